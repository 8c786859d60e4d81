"""Path operations on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A Hadoop path wrapper for listings and small metadata files. Spark handles bulk data I/O."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = self._hadoop("fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._files.isDirectory(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names in this directory, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        paths = self._paths_of(self._files.listStatus(self._hadoop_path))
        names = (path.rpartition("/")[2] for path in paths)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def all_files(self) -> list[str]:
        """Return the sorted URIs of all files at or under this path, including hidden files."""
        # Hadoop's recursive listFiles also fetches permissions, which on a mounted disk can spawn
        # a process for every file.
        files = []
        pending_dirs = [self._hadoop_path]
        is_dir = self._folder_test()
        while pending_dirs:
            statuses = self._files.listStatus(pending_dirs.pop())
            subdirs = self._sequence(statuses).filter(is_dir)
            subdir_paths = [subdirs.apply(i).getPath() for i in range(subdirs.size())]
            files += set(self._paths_of(statuses)) - {
                path.toString() for path in subdir_paths
            }
            pending_dirs += subdir_paths
        return sorted(files)

    def make_folder(self) -> Location:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._hadoop_path)
        return self

    def draft(self) -> Location:
        """Return a unique, hidden temporary path in this directory for an in-progress write."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Cannot move {self.path} to {target.path}.")

    def add_text(self, name: str, text: str) -> None:
        """Write a new UTF-8 file to this directory."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a new file to this directory."""
        temp_file = self.draft()
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths created by this process."""
        self._files.delete(self._hadoop_path, True)

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    def _sequence(self, array):
        array_seq = getattr(self.spark._jvm, "scala.collection.immutable.ArraySeq")
        return array_seq.unsafeWrapArray(array)

    def _folder_test(self):
        """Wrap ``FileStatus.isDirectory`` as a predicate to filter a listing in one JVM call."""
        jvm = self.spark._jvm
        invoke = jvm.java.lang.invoke
        function_class = jvm.scala.Function1._java_lang_class
        method = self._hadoop("fs.FileStatus")._java_lang_class.getMethod(
            "isDirectory", None
        )
        handle = invoke.MethodHandles.publicLookup().unreflect(method)
        return invoke.MethodHandleProxies.asInterfaceInstance(function_class, handle)

    def _paths_of(self, statuses) -> list[str]:
        """Return the paths of a ``FileStatus`` array, avoiding a JVM round trip per entry."""
        joined = self._sequence(
            self._hadoop("fs.FileUtil").stat2Paths(statuses)
        ).mkString("\0")
        return joined.split("\0") if joined else []
