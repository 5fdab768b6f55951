"""Path operations for any file system that Spark can access."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_UNFINISHED_FILE_ERRORS = {"FileNotFoundException", "EOFException", "ChecksumException"}


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through Hadoop to support both HDFS and object stores."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def new_child(self, prefix: str) -> ManagedLocation:
        """Return a uniquely named path in this directory."""
        return ManagedLocation(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def entries(self) -> dict[str, float]:
        """Map each entry name in this directory to its modification time in epoch seconds."""
        fs, path = self._hadoop()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in statuses
        }

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob such as ``*/part-*``, relative to this directory."""
        escaped_dir = Location(
            self.spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        )
        fs, path = (escaped_dir / pattern)._hadoop()
        matches = (entry.getPath().toString() for entry in fs.globStatus(path) or [])
        return [
            "/".join(name.split("/")[-1 - pattern.count("/") :]) for name in matches
        ]

    def move_into(self, target_dir: Location) -> None:
        """Move this file into ``target_dir``, creating the directory if needed."""
        (fs, path), (_, destination) = (
            self._hadoop(),
            (target_dir / self.name)._hadoop(),
        )
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"{self.path} could not be moved into {target_dir.path}")

    def read_json(self) -> Any:
        """Read a value stored by ``write_json``; return None for a missing or incomplete file."""
        fs, path = self._hadoop()
        try:
            with closing(fs.open(path)) as stream:
                return json.loads(stream.readAllBytes())
        except ValueError:
            return None
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                in _UNFINISHED_FILE_ERRORS
            ):
                return None
            raise

    def write_json(self, value: Any) -> None:
        """Write a small value as a JSON file, creating parent directories."""
        self.write_bytes(json.dumps(value).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, creating parent directories."""
        fs, path = self._hadoop()
        with closing(fs.create(path)) as stream:
            stream.write(bytearray(content))

    def _hadoop(self) -> tuple[Any, Any]:
        path_class, hadoop_conf = _get_hadoop_path_class_and_conf(self.spark)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


class ManagedLocation(Location):
    """A path generated by the current run. Only these paths can be deleted."""

    def remove(self) -> None:
        """Delete the path recursively."""
        fs, path = self._hadoop()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def create_until_exit(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        fs, path = self._hadoop()
        fs.mkdirs(path)
        fs.deleteOnExit(path)


@lru_cache(maxsize=4)
def _get_hadoop_path_class_and_conf(spark: SparkSession) -> tuple[Any, Any]:
    """Return Hadoop's ``Path`` class and configuration, including session storage credentials."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return spark._jvm.org.apache.hadoop.fs.Path, hadoop_conf
