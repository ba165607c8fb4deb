"""Basic file operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object store path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> "SharedPath":
        """The parent directory."""
        return SharedPath(
            self._spark, self._files.makeQualified(self._path).getParent().toString()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that do not know the session's default file system."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def has_match(self) -> bool:
        """Return whether the path, treated as a glob, matches any file or directory."""
        return bool(self._files.globStatus(self._path))

    def require_existing(self) -> None:
        """Raise ``FileNotFoundError`` if the path or glob has no matches."""
        if not self.has_match():
            raise FileNotFoundError(f"the input {self} does not exist")

    def require_new(self) -> None:
        """Raise ``FileExistsError`` if the path already exists."""
        if self.exists():
            raise FileExistsError(f"{self} already exists and will not be overwritten")

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def move_to(self, destination: "SharedPath") -> None:
        """Rename this path within its file system. Raise ``FileExistsError`` if the destination exists."""
        destination.require_new()
        destination.parent.make_folder()
        if not self._files.rename(self._path, destination._path):
            raise OSError(f"could not move {self} to {destination}")

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path._path, self._path):
            raise FileExistsError(f"{self} was written by another job")

    def new_temporary_folder(self, prefix: str) -> "SharedPath":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir
