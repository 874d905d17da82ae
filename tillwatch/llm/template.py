"""Compile a chat template: fold constants, then convert the syntax tree to Python closures.

Templates ship with models and are untrusted. A template can access only its messages and the
supplied constants, and can call only the functions allowlisted here. ``a.key`` is a dictionary
lookup, never Python attribute access, no source is passed to ``eval``, and the only loop is a
single pass over the messages. No state is shared between messages, so any slice of a conversation
can be rendered independently.

A short template could still exhaust memory by repeatedly doubling a string. Everything it builds or
writes therefore counts against a character budget that scales with the message size, and exceeding
the budget raises an error.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote

from tillwatch.llm.template_syntax import (
    Assign,
    Body,
    Call,
    ConditionalExpression,
    Constant,
    MessageLoop,
    Expression,
    Generation,
    If,
    Name,
    Output,
    ShortCircuit,
    Statement,
    TemplateError,
    parse,
)

# The per-message character budget is a base amount plus a multiple of the message size.
_BASE_CHAR_BUDGET = 1 << 20
_MESSAGE_BUDGET_MULTIPLIER = 256
# Scope key for the budget. It is not a valid identifier, so templates cannot reference it.
_BUDGET_KEY = "<allowance>"


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _estimate_size(value: object) -> int:
    """Estimate a value's rendered length in characters."""
    if isinstance(value, str):
        return len(value)
    if isinstance(value, dict):
        return sum(map(_estimate_size, value.values()))
    return 1 + sum(map(_estimate_size, value)) if isinstance(value, tuple) else 1


def _replacement_size(value: object, old: str, new: str) -> int:
    return _to_text(value).count(old) * len(new)


def _get_item(container: object, key: object) -> object:
    return container.get(key) if isinstance(container, dict) else container[key]


def _raise_template_error(reason: object) -> None:
    raise TemplateError(_to_text(reason))


_FUNCTIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda a, b: operator.index(a) % b,
    "~": lambda a, b: _to_text(a) + _to_text(b),
    "not": operator.not_,
    "in": lambda a, b: a in b,
    "not in": lambda a, b: a not in b,
    "[]": _get_item,
    "[,]": lambda *items: items,
    "capitalize": lambda value: _to_text(value).capitalize(),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": len,
    "lower": lambda value: _to_text(value).lower(),
    "raise_exception": _raise_template_error,
    "replace": lambda value, old, new: _to_text(value).replace(old, new),
    "trim": lambda value: _to_text(value).strip(),
    "upper": lambda value: _to_text(value).upper(),
    "urlencode": lambda value: quote(_to_text(value)),
}


class _CharBudget:
    """Tracks the remaining character budget for one message, or for code outside the loop."""

    def __init__(self, inputs: object = None):
        self._left = _BASE_CHAR_BUDGET + _MESSAGE_BUDGET_MULTIPLIER * _estimate_size(
            inputs
        )

    def charge(self, num_chars: int) -> None:
        self._left -= num_chars
        if self._left < 0:
            raise TemplateError("the template builds too much text")


@dataclass
class _OutputBuffer:
    """Accumulates rendered text and the character spans of its generation blocks."""

    parts: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0


_Scope = dict[str, object]
_RenderStep = Callable[[_Scope, _OutputBuffer], None]


class Template:
    """A compiled template. ``constants`` defines the names it can use besides its messages."""

    def __init__(self, source: str, **constants: str | int | bool | None):
        bindings = {**constants, _BUDGET_KEY: _CharBudget(constants)}
        self.tree = _fold_body(
            parse(source), {k: Constant(v) for k, v in bindings.items()}
        )
        loop_indices = [
            i for i, node in enumerate(self.tree) if isinstance(node, MessageLoop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one outermost loop over messages"
            )
        loop = self.tree[loop_indices[0]]
        self._message_name = loop.name
        self._opening = _compile_body(self.tree[: loop_indices[0]])
        self._each = _compile_body(loop.body)
        self._closing = _compile_body(self.tree[loop_indices[0] + 1 :])

    def render(
        self,
        messages: Sequence[Mapping[str, str]],
        offset: int = 0,
        total: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the character spans of its generation blocks.

        ``messages`` may be a slice, starting at ``offset``, of a conversation with ``total``
        messages. Concatenating the text of consecutive slices gives the full rendered conversation.
        """
        total = len(messages) if total is None else total
        scope = {_BUDGET_KEY: _CharBudget()}
        buffer = _OutputBuffer()
        self._opening(scope, buffer if offset == 0 else _OutputBuffer())
        for i, message in enumerate(map(dict, messages), offset):
            loop = dict(
                index0=i, index=i + 1, first=i == 0, last=i == total - 1, length=total
            )
            loop_scope = {
                "loop": loop,
                self._message_name: message,
                _BUDGET_KEY: _CharBudget(message),
            }
            self._each(scope | loop_scope, buffer)
        if offset + len(messages) == total:
            self._closing(scope, buffer)
        return "".join(buffer.parts), buffer.spans


def _fold_body(body: Body, known: dict[str, Expression]) -> Body:
    """Constant-fold statements in order; ``known`` maps each name to a constant or to itself."""
    folded: list[Statement] = []
    for statement in body:
        for node in _fold_statement(statement, known):
            match folded[-1:], node:
                case [Output(Constant(previous))], Output(Constant(current)):
                    folded[-1] = Output(
                        Constant(_to_text(previous) + _to_text(current))
                    )
                case _:
                    folded.append(node)
    return tuple(folded)


def _fold_statement(statement: Statement, known: dict[str, Expression]) -> Body:
    match statement:
        case Output(value):
            value = _fold_expression(value, known)
            if isinstance(value, Constant):
                known[_BUDGET_KEY].value.charge(_estimate_size(value.value))
            return (Output(value),)
        case Assign(name, value):
            value = _fold_expression(value, known)
            known[name] = value if isinstance(value, Constant) else Name(name)
            return () if isinstance(value, Constant) else (Assign(name, value),)
        case Generation(body):
            return (Generation(_fold_body(body, known)),)
        case MessageLoop(name, body):
            loop_bindings = {**known, "loop": Name("loop"), name: Name(name)}
            return (MessageLoop(name, _fold_body(body, loop_bindings)),)
        case If(test, then, otherwise):
            test = _fold_expression(test, known)
            if isinstance(test, Constant):
                return _fold_body(then if test.value else otherwise, known)
            return (If(test, *_fold_branches([then, otherwise], known)),)


def _fold_branches(branches: list[Body], known: dict[str, Expression]) -> list[Body]:
    """Constant-fold two branches. Names whose bindings differ become variables assigned in both."""
    branch_bindings = [dict(known) for _ in branches]
    folded = list(map(_fold_body, branches, branch_bindings))
    for name in sorted(branch_bindings[0].keys() | branch_bindings[1].keys()):
        values = [bindings.get(name, Constant(None)) for bindings in branch_bindings]
        if values[0] is not values[1]:
            known[name] = Name(name)
            for i, value in enumerate(values):
                folded[i] += (
                    (Assign(name, value),) if isinstance(value, Constant) else ()
                )
    return folded


def _fold_expression(
    expression: Expression, known: Mapping[str, Expression]
) -> Expression:
    match expression:
        case Name(name) if name not in known:
            raise TemplateError(f"{name} is not available to a template")
        case Name(name):
            return known[name]
        case ConditionalExpression(test, then, otherwise):
            test = _fold_expression(test, known)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, known)
            return ConditionalExpression(
                test, _fold_expression(then, known), _fold_expression(otherwise, known)
            )
        case ShortCircuit(first, second, short_circuit_on):
            first = _fold_expression(first, known)
            if isinstance(first, Constant):
                return (
                    first
                    if bool(first.value) == short_circuit_on
                    else _fold_expression(second, known)
                )
            return ShortCircuit(
                first, _fold_expression(second, known), short_circuit_on
            )
        case Call(function, _) if function not in _FUNCTIONS:
            raise TemplateError(f"{function} is not available to a template")
        case Call(function, arguments):
            call = Call(
                function,
                tuple(_fold_expression(argument, known) for argument in arguments),
            )
            all_constant = all(
                isinstance(argument, Constant) for argument in call.arguments
            )
            if all_constant and function != "raise_exception":
                return Constant(
                    _compile_expression(call)({_BUDGET_KEY: known[_BUDGET_KEY].value})
                )
            return call
    return expression


def _compile_body(body: Body) -> _RenderStep:
    steps = [_compile_statement(statement) for statement in body]

    def run_steps(scope: _Scope, buffer: _OutputBuffer) -> None:
        for step in steps:
            step(scope, buffer)

    return steps[0] if len(steps) == 1 else run_steps


def _compile_statement(statement: Statement) -> _RenderStep:
    match statement:
        case Output(value):
            return _make_output_step(_compile_expression(value))
        case Assign(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, buffer: scope.update({name: evaluate(scope)})
        case If(test, then, otherwise):
            condition = _compile_expression(test)
            if_true = _compile_body(then)
            if_false = _compile_body(otherwise)
            return lambda scope, buffer: (if_true if condition(scope) else if_false)(
                scope, buffer
            )
        case Generation(body):
            return _make_generation_step(_compile_body(body))
    raise TemplateError("the loop over messages cannot stand inside another block")


def _make_output_step(evaluate: Callable[[_Scope], object]) -> _RenderStep:
    def write(scope: _Scope, buffer: _OutputBuffer) -> None:
        text = _to_text(evaluate(scope))
        scope[_BUDGET_KEY].charge(len(text))
        buffer.parts.append(text)
        buffer.length += len(text)

    return write


def _make_generation_step(render_body: _RenderStep) -> _RenderStep:
    def record_span(scope: _Scope, buffer: _OutputBuffer) -> None:
        start = buffer.length
        num_prior_spans = len(buffer.spans)
        render_body(scope, buffer)
        # This span replaces any spans recorded by nested generation blocks.
        buffer.spans[num_prior_spans:] = [(start, buffer.length)]

    return record_span


def _compile_expression(expression: Expression) -> Callable[[_Scope], object]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return operator.itemgetter(name)
        case ConditionalExpression(test, then, otherwise):
            condition, if_true, if_false = map(
                _compile_expression, (test, then, otherwise)
            )
            return lambda scope: if_true(scope) if condition(scope) else if_false(scope)
        case ShortCircuit(first, second, short_circuit_on):
            left = _compile_expression(first)
            right = _compile_expression(second)
            return lambda scope: (
                left_value
                if bool(left_value := left(scope)) == short_circuit_on
                else right(scope)
            )
        case Call(name, arguments):
            return _compile_call(name, list(map(_compile_expression, arguments)))


def _compile_call(
    name: str, operands: list[Callable[[_Scope], object]]
) -> Callable[[_Scope], object]:
    function = _FUNCTIONS[name]

    def call(scope: _Scope) -> object:
        values = [operand(scope) for operand in operands]
        try:
            # Only replace can return far more text than its operands, so charge for it up front.
            if name == "replace":
                scope[_BUDGET_KEY].charge(_replacement_size(*values))
            result = function(*values)
        except (TypeError, IndexError, ZeroDivisionError) as error:
            raise TemplateError(f"cannot apply {name}: {error}") from None
        scope[_BUDGET_KEY].charge(_estimate_size(result))
        return result

    return call
