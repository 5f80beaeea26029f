"""Helpers for tasks to write binary files to shared storage and memory-map them."""

import re
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs


def unique_attempt_name(prefix: str) -> str:
    """Return a name unique to this task attempt. Only files reported by a successful attempt are ever read."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def create(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def open_memory_mapped(uri: str) -> pa.NativeFile:
    """Memory-map a file on a mounted filesystem, falling back to range reads for object stores."""
    filesystem, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def read_flat_array(uri: str, dtype: str) -> np.ndarray:
    with open_memory_mapped(uri) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> int:
    """Write named one-dimensional arrays to a single-row Arrow file and return their size in bytes."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    with create(uri) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write(batch)
    return batch.nbytes


def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """Read arrays written by ``write_arrays``. The read is zero-copy if the file can be memory-mapped."""
    with open_memory_mapped(uri) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
