"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import json
import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._spark = spark
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._system.getFileStatus(self._hadoop_path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid a slow Py4J call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._hadoop_path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def make_folder(self) -> None:
        """Create this directory if the path does not exist."""
        if not self.exists():
            self._system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Delete this path recursively. Only use this on paths created by the current job."""
        self._system.delete(self._hadoop_path, True)

    def publish_as(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``. A missing source is treated as already moved."""
        self._system.mkdirs(target._hadoop_path.getParent())
        if (
            self.exists()
            and not self._system.rename(self._hadoop_path, target._hadoop_path)
            and self.exists()
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_json(self) -> dict:
        """Parse a small JSON file, or return an empty dict if it does not exist."""
        return json.loads(self.read_text()) if self.exists() else {}

    def write_json(self, content: dict) -> None:
        """Write ``content`` atomically as JSON."""
        self.write_text(json.dumps(content))

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        with closing(self._system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file atomically, so readers never see a partial write."""
        temp_file = (
            Location(self._spark, self._hadoop_path.getParent().toString())
            / f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self._system.create(temp_file._hadoop_path)) as stream:
            stream.write(text.encode())
        if self.exists():
            temp_file._replace(self)
        else:
            temp_file.publish_as(self)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)

    def _replace(self, target: "Location") -> None:
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._hadoop_path, target._hadoop_path, options)
