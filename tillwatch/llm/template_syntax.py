"""Parse chat templates, written in a small subset of Jinja, into a syntax tree.

    {{ expression }}                      {% for message in messages %} ... {% endfor %}
    {% set name = expression %}           {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {# comment #}                         {% generation %} ... {% endgeneration %}

A ``-`` just inside a tag strips the whitespace on that side. Expressions support strings, integers,
``true``, ``false``, ``none``, lists, names, ``a.key``, ``a[key]``, filters as in ``a | trim``, the
operators ``% ~ + - == != < <= > >= in not and or``, ``a if b else c`` and ``raise_exception(a)``.
"""

import ast
from collections.abc import Iterator
from dataclasses import dataclass

import regex


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox, or rejects a conversation."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    """A call to an operator, filter or lookup, identified by name."""

    function: str
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class ConditionalExpression:
    """A ternary expression: ``then if test else otherwise``."""

    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class ShortCircuit:
    """An ``or`` or ``and`` expression: ``first if bool(first) == decisive else second``."""

    first: "Expression"
    second: "Expression"
    decisive: bool


Expression = Constant | Name | Call | ConditionalExpression | ShortCircuit


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: "Body"
    otherwise: "Body"


@dataclass(frozen=True)
class MessageLoop:
    name: str
    body: "Body"


@dataclass(frozen=True)
class Generation:
    body: "Body"


Statement = Output | Assign | If | MessageLoop | Generation
Body = tuple[Statement, ...]

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_PATTERN = regex.compile(
    rf"""(?:\s*\{{(?<kind>[{{%\#])-|\{{(?<kind>[{{%\#]))
    (?:(?<=\#-?).*?(?<close>-?\#\}})|(?<code>(?:{_STRING_PATTERN}|[^'"])*?)(?<close>-?[}}%]\}}))
    (?:(?<=-..)\s*)?""",
    regex.DOTALL | regex.VERBOSE,
)
_TOKEN_PATTERN = regex.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", regex.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
# Ordered from lowest to highest precedence.
_OPERATORS_BY_PRECEDENCE = (
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)


def parse(source: str) -> Body:
    """Parse a template into a syntax tree."""
    return _parse_body(_scan_template(source))[0]


def _scan_template(source: str) -> Iterator["Output | _Tag"]:
    """Yield ``Output`` nodes for text and expressions, and unparsed tags for statements."""
    position = 0
    for tag_match in [*_TAG_PATTERN.finditer(source), None]:
        text = source[position : tag_match.start() if tag_match else None]
        if regex.search(r"\{[{%#]", text):
            raise TemplateError(f"unclosed tag in {text!r}")
        if text:
            yield Output(Constant(text))
        if tag_match is None:
            return
        position = tag_match.end()
        if tag_match["close"][-2] != tag_match["kind"].replace("{", "}"):
            raise TemplateError(f"mismatched brackets in {tag_match[0]!r}")
        if tag_match["kind"] == "{":
            yield Output(_Tag(tag_match["code"]).last_expression())
        elif tag_match["kind"] == "%":
            yield _Tag(tag_match["code"])


def _parse_body(
    elements: Iterator["Output | _Tag"], *end_keywords: str
) -> tuple[Body, str, "_Tag | None"]:
    """Parse up to a tag starting with one of ``end_keywords``; return the body, keyword and tag."""
    statements = []
    for element in elements:
        if isinstance(element, Output):
            statements.append(element)
        elif end_keyword := element.accept(*end_keywords):
            if end_keyword != "elif":
                element.finish()
            return tuple(statements), end_keyword, element
        else:
            statements.append(_parse_statement(element, elements))
    if end_keywords:
        raise TemplateError(f"{end_keywords[-1]} is missing")
    return tuple(statements), "", None


def _parse_statement(tag: "_Tag", elements: Iterator["Output | _Tag"]) -> Statement:
    keyword = tag.expect("if", "set", "for", "generation")
    if keyword == "if":
        return _parse_if(tag, elements)
    if keyword == "generation":
        tag.finish()
        return Generation(_parse_body(elements, "endgeneration")[0])
    name = tag.name()
    if keyword == "set":
        tag.expect("=")
        return Assign(name, tag.last_expression())
    tag.expect("in")
    tag.expect("messages")
    tag.finish()
    return MessageLoop(name, _parse_body(elements, "endfor")[0])


def _parse_if(tag: "_Tag", elements: Iterator["Output | _Tag"]) -> If:
    test = tag.last_expression()
    then, end_keyword, closing_tag = _parse_body(elements, "elif", "else", "endif")
    if end_keyword == "elif":
        return If(test, then, (_parse_if(closing_tag, elements),))
    return If(
        test, then, _parse_body(elements, "endif")[0] if end_keyword == "else" else ()
    )


class _Tag:
    """A recursive descent parser for the tokens inside one tag."""

    def __init__(self, code: str):
        self._code = code.strip()
        self._tokens = _TOKEN_PATTERN.findall(code)[::-1]

    def accept(self, *choices: str) -> str | None:
        return (
            self._tokens.pop() if self._tokens and self._tokens[-1] in choices else None
        )

    def expect(self, *choices: str) -> str:
        if token := self.accept(*choices):
            return token
        raise self._error(" or ".join(choices))

    def name(self) -> str:
        if self._tokens and self._tokens[-1].isidentifier():
            return self._tokens.pop()
        raise self._error("a name")

    def finish(self) -> None:
        if self._tokens:
            raise self._error("the end of the tag")

    def last_expression(self) -> Expression:
        value = self._expression()
        self.finish()
        return value

    def _expression(self) -> Expression:
        value = self._either()
        if not self.accept("if"):
            return value
        test = self._either()
        return ConditionalExpression(
            test, value, self._expression() if self.accept("else") else Constant(None)
        )

    def _either(self) -> Expression:
        value = self._both()
        return (
            ShortCircuit(value, self._either(), decisive=True)
            if self.accept("or")
            else value
        )

    def _both(self) -> Expression:
        value = self._negation()
        return (
            ShortCircuit(value, self._both(), decisive=False)
            if self.accept("and")
            else value
        )

    def _negation(self) -> Expression:
        return (
            Call("not", (self._negation(),))
            if self.accept("not")
            else self._operation(0)
        )

    def _operation(self, precedence: int) -> Expression:
        if precedence == len(_OPERATORS_BY_PRECEDENCE):
            return self._suffixed()
        value = self._operation(precedence + 1)
        while operator := self.accept(*_OPERATORS_BY_PRECEDENCE[precedence]):
            if operator == "not":
                operator = f"not {self.expect('in')}"
            value = Call(operator, (value, self._operation(precedence + 1)))
        return value

    def _suffixed(self) -> Expression:
        value = self._atom()
        while suffix := self.accept(".", "[", "|"):
            if suffix == "|":
                name = self.name()
                value = Call(
                    name, (value, *(self._items(")") if self.accept("(") else ()))
                )
            else:
                key = (Constant(self.name()),) if suffix == "." else self._items("]")
                value = Call("[]", (value, *key))
        return value

    def _atom(self) -> Expression:
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Call("[,]", self._items("]"))
        if self.accept("-"):
            return Call("-", (Constant(0), self._atom()))
        if self._tokens and regex.fullmatch(
            rf"(?s)0|[1-9][0-9]*|{_STRING_PATTERN}", self._tokens[-1]
        ):
            return Constant(ast.literal_eval(self._tokens.pop().replace("\n", "\\n")))
        name = self.name()
        if self.accept("("):
            return Call(name, self._items(")"))
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Name(name)
        )

    def _items(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)

    def _error(self, expected: str) -> TemplateError:
        found = repr(self._tokens[-1]) if self._tokens else "nothing"
        return TemplateError(f"expected {expected} but found {found} in {self._code!r}")
