"""Shared storage for job artifacts: splits, models, key maps and stream state.

Everything a job writes lands below one root on the cluster's shared file
system. The root is the session's ``spark.affinity.store`` setting when given,
otherwise a folder beside the session's checkpoint directory
(``spark.checkpoint.dir``). Only when neither is set does the library fall back
to the SQL warehouse directory, which every session defines.

File-system calls go through Hadoop's ``FileSystem`` so that replacing an
artifact is a rename on HDFS, S3A or a local disk alike.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.affinity.store"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it under the store only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = _join(_fallback_root(spark), "checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _fallback_root(spark: SparkSession) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
    return _join(warehouse, "_affinity")


def store_root(spark: SparkSession) -> str:
    """Root folder for all artifacts of this library."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root
    cp = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if cp:
        return _join(cp.rstrip("/").rsplit("/", 1)[0] if _is_uuid_leaf(cp) else cp, "affinity-store")
    return _join(_fallback_root(spark), "store")


def _is_uuid_leaf(path: str) -> bool:
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(leaf)
        return True
    except ValueError:
        return False


def dataset_store(spark: SparkSession, data_dir: str) -> str:
    """Artifact folder for one input dataset, so models of different inputs never mix."""
    key = hashlib.sha1(_canonical(data_dir).encode("utf-8")).hexdigest()[:16]
    return _join(store_root(spark), f"data-{key}")


def _canonical(path: str) -> str:
    """Scheme-qualified paths (hdfs://, s3a://, file:) as given; local paths made absolute."""
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", path):
        return path.rstrip("/")
    return os.path.abspath(path)


def _join(*parts: str) -> str:
    head, *rest = parts
    out = head.rstrip("/")
    for p in rest:
        out = out + "/" + p.strip("/")
    return out


join = _join


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this run wrote itself (a staged version whose write failed)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise IOError(f"could not move {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file (a pointer or a fingerprint); an existing file is an error."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def new_version_name() -> str:
    return "v-" + uuid.uuid4().hex[:12]


def publish_version(spark: SparkSession, folder: str, staged: str) -> str:
    """Make a fully written version current by adding a new pointer file.

    Pointers are never rewritten or removed: each publish adds
    ``CURRENT-<time>-<id>`` naming its version, and the newest pointer wins.
    Earlier versions stay readable (their retention is an operator's choice),
    so neither a failed write nor a concurrent reader is left without one.
    """
    name = staged.rstrip("/").rsplit("/", 1)[-1]
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    tmp = _join(folder, f"_pointer-{stamp}.tmp")
    write_text(spark, tmp, name)
    rename(spark, tmp, _join(folder, f"{POINTER}{stamp}"))
    return _join(folder, name)


POINTER = "CURRENT-"


def _pointers(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().startswith(POINTER))


def published_versions(spark: SparkSession, folder: str) -> list[str]:
    """The names of all published versions, the oldest first."""
    texts = (read_text(spark, _join(folder, name)) for name in _pointers(spark, folder))
    return [text.strip() for text in texts if text and text.strip()]


def current_version(spark: SparkSession, folder: str) -> str | None:
    for name in reversed(_pointers(spark, folder)):
        text = read_text(spark, _join(folder, name))
        if text and text.strip():
            return text.strip()
    return None


def current_path(spark: SparkSession, folder: str) -> str | None:
    name = current_version(spark, folder)
    if not name:
        return None
    path = _join(folder, name)
    return path if exists(spark, path) else None


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of the names, sizes and modification times of the files under ``path``: changes when the input does."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return ""
    entries = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode("utf-8")).hexdigest()
