"""Session helpers: where jobs keep their tables, and Hadoop file-system access.

Published tables and stream checkpoints live under the shared folder the
cluster names in ``spark.checkpoint.dir``. The library reads that setting and
never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (HDFS, S3, ...) "
            "for published tables and checkpoints"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return "/".join([checkpoint_root(spark), "ordermill", *parts, uuid.uuid4().hex])


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """While the block writes wide rows, Spark generates only methods that the JVM compiles.

    The JVM interprets methods of more than 8,000 bytes, which takes about twice as long for order lines.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class HadoopFS:
    """Thin access to the Hadoop FileSystem of a path (local, HDFS, S3A ...)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self._Path(p)))

    def list_names(self, p: str, dirs_only: bool = False) -> list[str]:
        path = self._Path(p)
        if not self.fs.exists(path):
            return []
        return [
            s.getPath().getName()
            for s in self.fs.listStatus(path)
            if not dirs_only or s.isDirectory()
        ]

    def delete(self, p: str) -> None:
        """Remove a folder that the caller has made itself."""
        self.fs.delete(self._Path(p), True)

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self._Path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def create_text(self, p: str, text: str) -> None:
        """Create a new file holding ``text``; fails if the file already exists.

        The text is written under another name first, so no reader sees a part of it.
        """
        path = self._Path(p)
        draft = self._Path(path.getParent(), f".{path.getName()}.{uuid.uuid4().hex}")
        out = self.fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        options = self._jvm.org.apache.hadoop.fs.Options.Rename
        keep = self._gateway.new_array(options, 1)
        keep[0] = options.NONE  # an existing file stays, and the rename fails
        self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.fs.getUri(), self.fs.getConf()).rename(
            self.fs.makeQualified(draft), self.fs.makeQualified(path), keep)
