"""Binary file writes and range reads from within tasks, in a folder accessible to every executor.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits those rows as the
folder's manifest, so files from failed or speculative attempts are never listed or read.
"""

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

MANIFEST = "manifest"


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so tasks resolve a path without a scheme the same way Spark does."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().toASCIIString()


def unique_file_name(extension: str) -> str:
    """Return a file name that is unique across tasks and attempts."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.{extension}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for sequential writes."""
    fs, path = _locate(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _locate(uri)
    return fs.open_input_file(path)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if offset < 0 or offset + length > file.size():
        raise ValueError(
            f"bytes {offset} to {offset + length} lie outside the file, which may be cut off"
        )
    return file.read_at(length, offset)


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
