"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, path = get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.isFile(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.exists(path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, creating parent directories and overwriting any existing target."""
    source_fs, source_path = get_filesystem_and_path(spark, source)
    target_fs, target_path = get_filesystem_and_path(spark, target)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path), target_fs.create(target_path), source_fs.getConf()
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = get_filesystem_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories and overwriting any existing file."""
    fs, path = get_filesystem_and_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def create_at_once(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a new small file via rename, so readers never see a partial write."""
    write_text(spark, f"{location}.unfinished", text)
    rename(spark, f"{location}.unfinished", location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    fs, path = get_filesystem_and_path(spark, source)
    if not fs.rename(path, get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def get_filesystem_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
