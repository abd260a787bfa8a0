"""Read and write files with exact file names, which Spark's built-in writers cannot produce."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from io import BufferedReader
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem

_URI_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(.*)", re.DOTALL)
_MAX_NAME_BYTES = 255
_BUFFER_BYTES = 1 << 16
_COPY_BYTES = 4 << 20


class Folder:
    """A directory on shared storage, given by a qualified path such as ``hdfs://name/reports``."""

    def __init__(self, qualified_path: str):
        scheme, authority, path = _URI_PATTERN.fullmatch(qualified_path).groups()
        if scheme == "file":
            self._fs, self._root = LocalFileSystem(), path
        else:
            scheme = "s3" if scheme == "s3a" else scheme
            self._fs, self._root = FileSystem.from_uri(
                f"{scheme}://{authority}{quote(path)}"
            )

    def names(self, file_type: FileType) -> list[str]:
        entries = self._fs.get_file_info(FileSelector(self._root))
        return sorted(entry.base_name for entry in entries if entry.type == file_type)

    def open(self, relative_path: str) -> pa.NativeFile:
        """Open a file written by ``put`` for random-access reads."""
        return self._fs.open_input_file(f"{self._root}/{sanitize_path(relative_path)}")

    def put(self, relative_path: str, content: Iterable[bytes]) -> bool:
        """Write ``content`` to ``sanitize_path(relative_path)``; return False if it is a directory.

        The write is atomic, so a failed or retried task never leaves a partial file at that path.
        """
        path = f"{self._root}/{sanitize_path(relative_path)}"
        if self._fs.get_file_info(path).type == FileType.Directory:
            return False
        parent = posixpath.dirname(path)
        self._fs.create_dir(parent)
        tmp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
        with self._fs.open_output_stream(tmp_path, buffer_size=_BUFFER_BYTES) as stream:
            stream.writelines(content)
        self._fs.move(tmp_path, path)
        return True


def sanitize_path(relative_path: str) -> str:
    """Sanitize ``relative_path`` to prevent path traversal and fit file name length limits."""
    return "/".join(map(_sanitize_name, relative_path.replace("\0", "%00").split("/")))


def write_line_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive rows with the same ``path`` to one file.

    If a path conflicts with an existing directory, yield it and stop.
    """
    folder = Folder(root)
    columns = (
        [col.to_numpy(zero_copy_only=False) for col in batch.columns]
        for batch in batches
    )
    rows = (row for paths, lines in columns for row in zip(paths, lines, strict=True))
    for path, group in groupby(rows, itemgetter(0)):
        if not folder.put(
            path, (f"{line}\n".encode() for _, line in group if line is not None)
        ):
            yield pa.record_batch({"path": [path]})
            return


def concat_parts(
    scratch_dir: str, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate the numbered part files in each row's ``id`` directory into the file ``path``.

    Yield any paths that conflict with an existing directory.
    """

    def read_parts(parts_dir: Folder) -> Iterator[bytes]:
        for name in filter(str.isdigit, parts_dir.names(FileType.File)):
            with parts_dir.open(name) as part:
                yield from iter(partial(part.read, _COPY_BYTES), b"")

    for file in (row for batch in batches for row in batch.to_pylist()):
        if not Folder(root).put(
            file["path"], read_parts(Folder(f"{scratch_dir}/{file['id']}"))
        ):
            yield pa.record_batch({"path": [file["path"]]})


def read_pieces(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each row's line-aligned file split into a ``content`` column.

    A split contains the lines of ``path`` that begin within ``size`` bytes from offset ``start``.
    Splits after the first also get the file's first line as ``head``. Read failures are reported
    in ``error``.
    """
    result_schema = pa.schema(
        {"head": pa.binary(), "content": pa.binary(), "error": pa.string()}
    )

    def read_split(path: str, start: int) -> dict:
        parent, _, name = path.rpartition("/")
        try:
            with BufferedReader(Folder(parent).open(name), _BUFFER_BYTES) as file:
                header = file.readline() if start else b""
                if start:
                    file.seek(start - 1)
                    file.readline()
                remaining = start + size - file.tell()
                content = (
                    file.read(remaining - 1) + file.readline() if remaining > 0 else b""
                )
        except OSError as error:
            return {"error": str(error)}
        return {"head": header, "content": content}

    for batch in batches:
        schema = pa.unify_schemas([batch.schema, result_schema])
        buffer = []
        buffered_bytes = 0
        for row_number, split in enumerate(batch.to_pylist(), start=1):
            buffer.append(split | read_split(split["path"], split["start"]))
            buffered_bytes += len(buffer[-1].get("content", b""))
            if buffered_bytes >= _COPY_BYTES or row_number == len(batch):
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0


def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a ``(root, dir)`` row for every subdirectory of each row's qualified ``location``."""
    for batch in batches:
        for row in batch.to_pylist():
            names = pa.array(
                Folder(row["location"]).names(FileType.Directory), pa.string()
            )
            yield pa.record_batch(
                {"root": pa.repeat(row["root"], len(names)), "dir": names}
            )


def _sanitize_name(name: str) -> str:
    if name in ("", ".", ".."):
        return f"%{name}"
    if len(encoded := name.encode()) <= _MAX_NAME_BYTES:
        return name
    # Replace only the middle of the name, using a digest to avoid collisions.
    digest = f"~{hashlib.sha256(encoded).hexdigest()[:21]}~".encode()
    bytes_per_side = (_MAX_NAME_BYTES - len(digest)) // 2
    return (encoded[:bytes_per_side] + digest + encoded[-bytes_per_side:]).decode(
        errors="ignore"
    )
