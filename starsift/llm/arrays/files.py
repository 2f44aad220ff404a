"""Serialize dataclasses of arrays to a memory-mappable file format.

Layout: the arrays, each padded to a multiple of eight bytes; a JSON footer that mirrors the
dataclass, with ``[dtype, count, offset]`` in place of each array; the footer length as an
eight-byte little-endian integer; and ``MAGIC``.
"""

from __future__ import annotations

import json
import re
from dataclasses import fields, is_dataclass
from typing import Any, TypeVar, get_args, get_origin, get_type_hints
from uuid import uuid4

import numpy as np
from pyarrow import fs

T = TypeVar("T")

MAGIC = b"SIFTARR1"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if local_match := re.fullmatch(r"(?:file:)?/+(.*)", path):
        return fs.LocalFileSystem(use_mmap=True), f"/{local_match[1]}"
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))


def make_folder(path: str) -> None:
    filesystem, resolved_path = _resolve_filesystem(path)
    filesystem.create_dir(resolved_path)


def write_arrays(content: Any, path: str) -> None:
    """Write ``content`` to a file in an existing directory.

    Writes to a temporary file and renames it when complete, so failed or duplicate tasks are safe.
    """
    filesystem, final_path = _resolve_filesystem(path)
    temp_path = f"{final_path}.{uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:

        def serialize(value: Any) -> Any:
            if isinstance(value, np.ndarray):
                offset = stream.tell()
                stream.write(value.tobytes() + bytes(-value.nbytes % 8))
                return [value.dtype.str, len(value), offset]
            if is_dataclass(value):
                return {
                    field.name: serialize(getattr(value, field.name))
                    for field in fields(value)
                }
            return (
                [serialize(item) for item in value]
                if isinstance(value, list)
                else value
            )

        footer = json.dumps(serialize(content)).encode()
        stream.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
    filesystem.move(temp_path, final_path)


def map_arrays(cls: type[T], path: str) -> T:
    """Load a file as the dataclass ``cls``, memory-mapping local files and reading remote ones."""
    filesystem, resolved_path = _resolve_filesystem(path)
    with filesystem.open_input_file(resolved_path) as source:
        data = memoryview(source.read_buffer())
    if bytes(data[-8:]) != MAGIC:
        raise ValueError(f"{path} is not a complete array file")

    def deserialize(target_type: Any, serialized: Any) -> Any:
        if target_type is np.ndarray:
            return np.frombuffer(data, *serialized)
        if is_dataclass(target_type):
            field_types = get_type_hints(target_type)
            return target_type(
                **{
                    name: deserialize(field_types[name], value)
                    for name, value in serialized.items()
                }
            )
        if get_origin(target_type) is list:
            return [deserialize(get_args(target_type)[0], item) for item in serialized]
        return serialized

    footer_length = int.from_bytes(data[-16:-8], "little")
    return deserialize(cls, json.loads(bytes(data[-16 - footer_length : -16])))
