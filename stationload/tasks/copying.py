"""List, read and atomically write files inside Spark tasks."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs

# File names that Spark's file sources ignore.
_HIDDEN_NAME_PATTERN = re.compile(r"^\.|^_[^=]*$|\._COPYING_$")
_ENTRIES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def _read(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        return file.read()


def _content_matches(filesystem: fs.FileSystem, path: str, content: bytes) -> bool:
    size_matches = filesystem.get_file_info(path).size == len(content)
    return size_matches and _read(filesystem, path) == content


def copy_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str, staging_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each `file_bytes` to its `file_path` under `folder_uri`, skipping unchanged files."""
    (filesystem, target_dir), (_, staging_dir) = resolve_uri(folder_uri), resolve_uri(
        staging_uri
    )
    for batch in batches:
        copied = []
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            target_path = f"{target_dir}/{path}"
            content = content.as_py()
            copied.append(not _content_matches(filesystem, target_path, content))
            if copied[-1]:
                staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    staging_path, compression=None
                ) as stream:
                    stream.write(content)
                filesystem.create_dir(posixpath.dirname(target_path))
                filesystem.move(staging_path, target_path)
        yield pa.record_batch({"copied": pa.array(copied, pa.bool_())})


def list_folders(
    batches: Iterator[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """List each `file_path` directory non-recursively. All paths are relative to `root_uri`."""
    filesystem, root = resolve_uri(root_uri)
    entries = (
        (
            posixpath.join(folder, info.base_name),
            not info.is_file,
            info.size,
            info.mtime,
        )
        for batch in batches
        for folder in batch["file_path"].to_pylist()
        for info in filesystem.get_file_info(
            fs.FileSelector(posixpath.join(root, folder))
        )
        if info.type in (fs.FileType.File, fs.FileType.Directory)
        and not _HIDDEN_NAME_PATTERN.search(info.base_name)
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_LISTING_SCHEMA)


def read_files(paths: pa.Array, root_uri: str) -> pa.Array:
    """Read the raw bytes of the given files under `root_uri`."""
    filesystem, root = resolve_uri(root_uri)
    contents = [
        _read(filesystem, posixpath.join(root, path)) for path in paths.to_pylist()
    ]
    return pa.array(contents, pa.binary())
