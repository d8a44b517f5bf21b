"""File utilities that work on both the driver and executors, with any Arrow filesystem."""

import os
import re
import uuid
from contextlib import suppress
from datetime import datetime, timezone
from functools import cache, lru_cache

from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[A-Za-z][\w+.-]*):(?=/)(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.S
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

WORK_SUFFIX = ".loadbay-work"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default filesystem so Spark and Arrow resolve it to the same location."""
    if _URI_PATTERN.fullmatch(path)["scheme"]:
        return path.rstrip("/")
    default_fs = _default_file_system(spark)
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path or a URI")
    return default_fs.rstrip("/") + path.rstrip("/")


@lru_cache(maxsize=8)
def _default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``uri`` to a ``(filesystem, path)`` pair. The path is never percent-decoded."""
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), os.path.abspath(path)
    filesystem, root = _get_file_system(_SCHEME_ALIASES.get(scheme, scheme), host or "")
    return filesystem, root.rstrip("/") + path


@cache
def _get_file_system(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{host}/")


def exists(uri: str) -> bool:
    filesystem, path = resolve_uri(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def make_folder(uri: str) -> None:
    filesystem, path = resolve_uri(uri)
    filesystem.create_dir(path)


def children(uri: str) -> list[fs.FileInfo]:
    """List a directory non-recursively, returning an empty list if it does not exist."""
    filesystem, path = resolve_uri(uri)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def read_file(uri: str) -> bytes | None:
    """Read a small file into memory, returning None if it does not exist."""
    filesystem, path = resolve_uri(uri)
    with suppress(FileNotFoundError), filesystem.open_input_file(path) as stream:
        return stream.read()
    return None


def write_file(uri: str, content: bytes, temp_dir: str | None = None) -> None:
    """Write a file atomically by renaming a temporary file, created in the same directory by default."""
    filesystem, path = resolve_uri(uri)
    _, temp_path = resolve_uri(
        f"{temp_dir or uri.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def work_folders(folder: str) -> list[str]:
    """Return the candidate directories for staged and archived files: a sibling of ``folder`` or a hidden child."""
    nested_dir = f"{folder}/{WORK_SUFFIX}"
    return (
        [f"{folder}{WORK_SUFFIX}", nested_dir]
        if _URI_PATTERN.fullmatch(folder)["path"]
        else [nested_dir]
    )


def work_folder(folder: str) -> str:
    """Return the active work directory for ``folder``.

    Use the sibling directory unless it cannot be created or a nested one already exists.
    """
    sibling_dir = work_folders(folder)[0]
    nested_dir = work_folders(folder)[-1]
    if not exists(nested_dir):
        with suppress(PermissionError):
            make_folder(sibling_dir)
            return sibling_dir
    return nested_dir


class NewFolder:
    """A uniquely named directory created by this run. The library never deletes anything else.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, parent: str, label: str):
        self.uri = f"{parent}/{label}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        self._store, self._path = resolve_uri(self.uri)
        self._store.create_dir(self._path)

    def discard(self) -> None:
        with suppress(OSError):
            self._store.delete_dir(self._path)

    def __enter__(self) -> "NewFolder":
        return self

    def __exit__(self, *error) -> None:
        self.discard()
