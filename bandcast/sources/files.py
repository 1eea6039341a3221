"""File operations via the Hadoop FileSystem API, which supports any storage Spark can write to."""

import uuid
from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow filesystem and path, as tasks can't call Hadoop."""
    uri = quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    return FileSystem.from_uri(path if path.startswith("/") else uri)


def make_staging_path(path: str) -> str:
    """Return a unique hidden path in the file's directory for staging its replacement."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


class Files:
    """Hadoop client for file operations that DataFrame readers and writers don't provide."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, which resolves the same way on every node."""
        return self._locate(path)[1].toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or ``[]`` if it doesn't exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def modified_at(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def publish(self, path: str, text: str) -> None:
        """Write a small text file atomically, so readers never see a partial write."""
        staging_path = make_staging_path(self.qualified(path))
        fs, hadoop_path = self._locate(staging_path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())
        self.put_in_place(staging_path, path)

    def put_in_place(self, staging_path: str, path: str) -> None:
        """Rename a staged file to ``path``, atomically overwriting any existing file."""
        (fs, source), (_, target) = self._locate(staging_path), self._locate(path)
        overwrite = getattr(self._hadoop.fs, "Options$Rename").OVERWRITE
        options = self._jvm.java.lang.reflect.Array.newInstance(overwrite.getClass(), 1)
        options[0] = overwrite
        file_context = self._hadoop.fs.FileContext.getFileContext(
            fs.getUri(), self._conf
        )
        file_context.rename(source, target, options)

    def default_temporary_root(self) -> str:
        """Return Hadoop's temporary directory on the session's default filesystem."""
        return self.qualified(self._conf.get("hadoop.tmp.dir"))

    def make_folder(self, prefix: str) -> "OwnFolder":
        """Create a directory whose path is ``prefix`` followed by a unique suffix."""
        path = f"{prefix}{uuid.uuid4().hex}"
        return OwnFolder(path, *self._locate(path))

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        return fs, fs.makeQualified(hadoop_path)


class OwnFolder:
    """A directory created by this application. The library never deletes any other directory."""

    def __init__(self, path: str, fs: JavaObject, hadoop_path: JavaObject):
        self.path = path
        self._system, self._location = fs, hadoop_path
        fs.mkdirs(hadoop_path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
