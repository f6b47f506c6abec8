"""Replace-never-append table storage with completion markers.

Every write of a layer goes to a new folder, so a rerun never appends.  Once
it is complete, a small marker file is switched to it, which also records the
run that wrote it.  Readers see the old contents or the new ones, never a part
of them, and tables read earlier stay readable.  A layer without a matching
marker is treated as not written, so a job stopped part-way resumes from the
first layer that is missing.  Older versions are left to the owner of the
folder to remove.  File-system calls go through Hadoop's ``FileSystem`` so
that the same code works on local disk and on cluster storage.
"""

from __future__ import annotations

import csv
import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

MARKER_DIR = "_markers"

# Layers are written once and read a few times, so smaller files are worth some more work.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local session gets a fresh local folder.  On a
    cluster that is an error, as executors don't share their disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="landfall-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df: DataFrame, *by: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used where a plan would otherwise be computed twice (read by two
    branches) or where lineage must be cut; unlike an eager RDD checkpoint,
    the rows are computed once and stored columnar.  Rows are kept apart by
    the columns ``by``, so that those of one value can be read alone.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/landfall/_materialized/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(by) or None, compression=COMPRESSION)
    return spark.read.parquet(path)


def workspace(spark: SparkSession, job: str, input_dir: str | None = None) -> str:
    """Default output folder for a job: under the cluster's checkpoint folder.

    Jobs whose state carries over between runs pass their ``input_dir`` so
    that different inputs never share state.  See :func:`checkpoint_root`.
    """
    base = f"{checkpoint_root(spark).rstrip('/')}/landfall/{job}"
    if input_dir is None:
        return base
    tag = hashlib.sha256(input_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{tag}"


class _Fs:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def write_text(self, path: str, text: str) -> None:
        p, fs = self._path(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def replace_with(self, src: str, dst: str) -> None:
        """Rename ``src`` onto ``dst`` in one step, replacing ``dst`` if present."""
        jvm = self._jvm
        p_src, p_dst = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p_dst.toUri(), self._conf)
        opts = self._jvm.org.apache.hadoop.fs.Options.Rename
        arr = self._gateway.new_array(opts, 1)
        arr[0] = opts.OVERWRITE
        fc.rename(p_src, p_dst, arr)

    def header(self, uri: str) -> list[str]:
        """The first record of a CSV file, compressed or not; nothing more is read."""
        jvm = self._jvm
        p = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream = p.getFileSystem(self._conf).open(p)
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(self._conf).getCodec(p)
        text = codec.createInputStream(stream) if codec else stream
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8"))
        try:
            lines = (f"{line}\n" for line in iter(reader.readLine, None))
            return next((record for record in csv.reader(lines) if record), [])
        finally:
            reader.close()

    def read_text(self, path: str) -> str | None:
        p, fs = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


def widest_header(spark: SparkSession, path: str | list[str]) -> int:
    """The largest number of columns that a header of the CSV files names, at least 1."""
    files = spark.read.text(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        return max(map(len, pool.map(_Fs(spark).header, files)), default=1) or 1


class LayerStore:
    """Named Parquet layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark)

    def path(self, name: str) -> str:
        """Folder with the current contents of layer ``name``."""
        version = (self.marker(name) or {}).get("version")
        return f"{self.root}/{name}/{version}" if version else f"{self.root}/{name}"

    def _marker(self, name: str) -> str:
        return f"{self.root}/{MARKER_DIR}/{name}.json"

    def replace(self, name: str, write: Callable[[str], None], token: str | None = None) -> None:
        """Let ``write`` fill a new folder, then make that the contents of the layer."""
        version = f"version-{uuid.uuid4().hex}"
        write(f"{self.root}/{name}/{version}")
        self.set_marker(name, {"state": "done", "token": token, "version": version})

    def write(self, name: str, df: DataFrame, token: str | None = None) -> DataFrame:
        """Replace layer ``name`` with ``df`` and read it back."""
        self.replace(name, lambda path: df.write.parquet(path, compression=COMPRESSION), token)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self.path(name))

    def set_marker(self, name: str, info: dict) -> None:
        """Write the marker in one step, so that a stop never leaves half of one."""
        draft = f"{self._marker(name)}.{uuid.uuid4().hex}"
        self._fs.write_text(draft, json.dumps(info, sort_keys=True))
        self._fs.replace_with(draft, self._marker(name))

    def marker(self, name: str) -> dict | None:
        text = self._fs.read_text(self._marker(name))
        return json.loads(text) if text else None

    def is_complete(self, name: str, token: str | None) -> bool:
        m = self.marker(name)
        return (
            m is not None
            and m.get("state") == "done"
            and m.get("token") == token
            and self._fs.exists(f"{self.path(name)}/_SUCCESS")
        )

    def write_text(self, relpath: str, text: str) -> None:
        self._fs.write_text(f"{self.root}/{relpath}", text)

    def read_text(self, relpath: str) -> str | None:
        return self._fs.read_text(f"{self.root}/{relpath}")


CURRENT = "_CURRENT"


def full_refresh(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` atomically and read it back.

    The new contents are written as a fresh version folder beside the old
    one; only when that write has succeeded is the ``_CURRENT`` pointer
    switched to it, by a rename that replaces the old pointer in one step.
    Readers (:func:`read_current`) therefore see the old or the new table,
    never a partial one, and a rerun never appends.
    """
    fs = _Fs(spark)
    version = f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{version}")
    tmp = f"{path}/_pointer-{version}"
    fs.write_text(tmp, version)
    fs.replace_with(tmp, f"{path}/{CURRENT}")
    return read_current(spark, path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The version of a table that ``_CURRENT`` points to."""
    version = _Fs(spark).read_text(f"{path}/{CURRENT}")
    if not version:
        raise FileNotFoundError(f"no current version at {path}")
    return spark.read.parquet(f"{path}/{version.strip()}")
