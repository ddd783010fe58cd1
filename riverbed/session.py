"""Session settings the operators rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All times in the data are UTC; render and bucket them in UTC too.

    JSON objects may repeat a member; the last one counts.
    """
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage cuts.

    A cluster names it in ``spark.checkpoint.dir``; it is read from the
    session and never replaced. A local session without it gets a fresh
    folder.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    path = tempfile.mkdtemp(prefix="riverbed-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "riverbed") -> SparkSession:
    """A local session with the settings the library assumes (tests, benchmarks)."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("RIVERBED_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Pandas functions and partition writers are pickled with references to
    the package, so executors must be able to import it. The package is
    zipped and added with ``addPyFile``, the programmatic form of
    ``--py-files``; Spark then serves it to every executor.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    folder = local if "://" not in root and os.path.isdir(local) else tempfile.mkdtemp(prefix="riverbed-pkg-")
    base = os.path.join(folder, f"riverbed-{app}")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(here), base_dir=os.path.basename(here))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def cluster_conf(input_bytes: int, target_partition_bytes: int = 256 << 20, streaming_state: bool = False) -> dict[str, str]:
    """Settings sized for a cluster run over ``input_bytes`` of input.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    of shuffled data before AQE coalesces small ones; input splits match the
    same size; AQE splits skewed join partitions above 5x the median and
    ``target_partition_bytes``. Pass the result to ``SparkSession.builder``
    (``.config(map=...)``) or ``spark-submit --conf``.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if streaming_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
    return conf
