"""Model versions as tables.

A model store is a folder of append-only Parquet tables:

- `model_runs`: one record per training run (params, counts, training range,
  rows per tree and score threshold);
- `model_promotions`: which run became current, in `promo_seq` order;
- `scaler_params` and `forest_nodes`: the fitted model of each run, each
  forest in a folder of its own;
- `model_versions`: the runs whose scaler and forest are both stored, so that
  nobody has to look for them among the forests;
- `run_artifacts`: what a run records besides the model itself (feature
  signature, input example, PCA axes, summary text), as JSON text.

A store may sit on top of read-only base tables (`<base>/<name>.parquet`);
new versions are appended under its own root. A version's files are written
before its run record, and the promotion comes last, so a reader never sees a
current version whose files are missing.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwatch.config import FEATURES
from stationwatch.operators.forest import MAX_FOREST_NODES, PackedForest
from stationwatch.operators.scaling import scaler_from_rows

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("train_from", T.TimestampType()),
        T.StructField("train_to", T.TimestampType()),
        T.StructField("sample_size", T.LongType()),
        T.StructField("score_threshold", T.DoubleType()),
    ]
)

PROMOTION_SCHEMA = T.StructType(
    [
        T.StructField("promo_seq", T.LongType()),
        T.StructField("promoted_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)

FOREST_SCHEMA = (
    "tree_id int, node_id int, depth int, feature string, threshold double, "
    "left_child int, right_child int, node_size bigint, run_id string"
)

VERSION_SCHEMA = "run_id string"

# Hyper-parameters of the first model, used when a run logged none.
DEFAULT_PARAMS = {
    "n_estimators": "1000",
    "contamination": "0.00125",
    "random_state": "42",
    "pca_components": "3",
}


class ModelStore:
    """Append-only model tables under `root`, optionally over base tables."""

    def __init__(self, spark: SparkSession, root: str | None = None, base: str | None = None):
        if root is None and base is None:
            raise ValueError("a model store needs a root folder, base tables or both")
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.base = base.rstrip("/") if base else None

    def _read(self, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
        try:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def table(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        parts = []
        if self.base:
            found = self._read(f"{self.base}/{name}.parquet")
            if found is not None:
                parts.append(found)
        if self.root:
            found = self._read(f"{self.root}/{name}", schema)
            if found is not None:
                parts.append(found)
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"model store has no table {name}")
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def append(self, name: str, df: DataFrame, *partition_by: str) -> None:
        if not self.root:
            raise ValueError("this model store is read-only: it has no root folder")
        df.write.mode("append").partitionBy(*partition_by).parquet(f"{self.root}/{name}")

    def runs(self) -> DataFrame:
        return self.table("model_runs", RUN_SCHEMA)

    def promotions(self) -> DataFrame:
        return self.table("model_promotions", PROMOTION_SCHEMA)

    def scaler_params(self) -> DataFrame:
        return self.table("scaler_params")

    def forest_nodes(self) -> DataFrame:
        return self.table("forest_nodes", FOREST_SCHEMA)

    def forest(self, version: str) -> DataFrame:
        """The nodes of one version's trees; no other version's files are read."""
        own = self._read(f"{self.root}/forest_nodes", FOREST_SCHEMA) if version in self._own_versions() else None
        return (self.forest_nodes() if own is None else own).where(F.col("run_id") == version)

    def _own_versions(self) -> set[str]:
        own = self._read(f"{self.root}/model_versions", VERSION_SCHEMA) if self.root else None
        return set() if own is None else {r[0] for r in own.collect()}

    @cached_property
    def _base_versions(self) -> set[str]:
        """The base tables never change, so their forests are looked through once."""
        tables = [self._read(f"{self.base}/{name}.parquet") for name in ("scaler_params", "forest_nodes")] if self.base else [None]
        if any(table is None for table in tables):
            return set()
        scaler, forest = (table.select("run_id").distinct() for table in tables)
        return {r[0] for r in scaler.join(forest, "run_id", "left_semi").collect()}

    def complete_versions(self) -> set[str]:
        """The runs that have both a scaler and a forest."""
        return self._base_versions | self._own_versions()


def promotion_history(store: ModelStore) -> DataFrame:
    """One row per promotion: the time range it was current, whether its run
    has a stored model, and the run that actually served (the earliest-started
    run with a model when the promoted one has none)."""
    catalog = Catalog(store)
    with_model = store.spark.createDataFrame([(v, True) for v in sorted(catalog.with_model)], "run_id string, has_model boolean")
    nxt = Window.orderBy("promo_seq")
    # The promotion log has a row per promotion, so one ordered window is cheap.
    return (
        store.promotions().withColumn("effective_to", F.lead("promoted_at").over(nxt))
        .join(with_model, "run_id", "left")
        .select(
            "promo_seq",
            "run_id",
            F.col("promoted_at").alias("effective_from"),
            "effective_to",
            F.coalesce("has_model", F.lit(False)).alias("has_model"),
            F.when(F.col("has_model"), F.col("run_id")).otherwise(F.lit(catalog.fallback())).alias("serving_run_id"),
        )
    )


@dataclass
class Resolution:
    requested_run_id: str | None
    run_id: str

    @property
    def fell_back(self) -> bool:
        return self.requested_run_id != self.run_id


class Catalog:
    """The store's model metadata, each table fetched when first needed: run
    records, promotions, scaler rows and the complete versions. All are small:
    one row per run, promotion or (run, feature). Forests are never read."""

    def __init__(self, store: ModelStore):
        self.store = store

    @cached_property
    def runs(self) -> pd.DataFrame:
        return self.store.runs().toArrow().to_pandas()

    @cached_property
    def promotions(self) -> pd.DataFrame:
        return self.store.promotions().toArrow().to_pandas()

    @cached_property
    def scaler(self) -> pd.DataFrame:
        return self.store.scaler_params().toArrow().to_pandas()

    @cached_property
    def with_model(self) -> set[str]:
        return self.store.complete_versions()

    def run(self, run_id: str) -> dict | None:
        found = self.runs[self.runs["run_id"] == run_id]
        return None if found.empty else found.iloc[0].to_dict()

    def fallback(self) -> str | None:
        """The earliest-started run with a stored model."""
        cands = self.runs[self.runs["run_id"].isin(self.with_model)]
        if cands.empty:
            return None
        return cands.sort_values(["start_time", "run_id"]).iloc[0]["run_id"]

    def resolve(self) -> Resolution:
        requested = None
        if not self.promotions.empty:
            requested = self.promotions.sort_values("promo_seq").iloc[-1]["run_id"]
            if requested in self.with_model:
                return Resolution(requested, requested)
        fallback = self.fallback()
        if fallback is None:
            raise LookupError("no run in the model store has a stored model")
        return Resolution(requested, fallback)


def resolve_current(store: ModelStore) -> Resolution:
    """The run named by the highest promo_seq, or the earliest-started run with
    a stored model when that run has none (or nothing was promoted)."""
    return Catalog(store).resolve()


@dataclass
class AnomalyModel:
    """A loaded model: scaler statistics, packed forest and cut-off."""

    run_id: str
    features: tuple[str, ...]
    scaler: dict[str, tuple[float, float]]
    forest: PackedForest
    sample_size: int
    threshold: float
    params: dict[str, str] = field(default_factory=dict)
    n_nodes: int = 0
    requested_run_id: str | None = None
    run: dict = field(default_factory=dict)

    @property
    def fell_back(self) -> bool:
        return self.requested_run_id is not None and self.requested_run_id != self.run_id

    def broadcast_forest(self, spark: SparkSession):
        """The packed forest as a broadcast variable, created once per model."""
        if getattr(self, "_broadcast", None) is None:
            self._broadcast = spark.sparkContext.broadcast(self.forest)
        return self._broadcast

    def check_input(self, df: DataFrame) -> None:
        """Fail clearly when the input lacks a feature the model needs."""
        missing = [f for f in self.features if f not in df.columns]
        if missing:
            raise ValueError(f"input lacks model features {missing}; it has {df.columns}")


def _py(value):
    """A pandas scalar as a plain Python value (Timestamp to datetime, NA to None)."""
    if value is None or (not isinstance(value, (dict, list, str)) and pd.isna(value)):
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value


def load_model(
    store: ModelStore, version: str | None = None, features: Sequence[str] = FEATURES, catalog: Catalog | None = None
) -> AnomalyModel:
    """Load a named version, or the current one (with its fallback). A `catalog`
    that was read before saves reading it again."""
    catalog = catalog or Catalog(store)
    if version is None:
        res = catalog.resolve()
        version, requested = res.run_id, res.requested_run_id
    else:
        requested = version
    feats = tuple(features)
    scaler_rows = catalog.scaler[catalog.scaler["run_id"] == version].to_dict("records")
    # Repeated copies of a scaler row are allowed; they carry equal values.
    stats = scaler_from_rows(scaler_rows, feats)
    stored = sorted({r["feature"] for r in scaler_rows})
    if stored != sorted(feats):
        raise ValueError(f"model {version} was fitted on {stored}, not {sorted(feats)}")
    # A forest is bounded by its parameters; fetching one row past the limit
    # tells an oversized forest apart without pulling all of it.
    nodes: pd.DataFrame = (
        store.forest(version)
        .drop("run_id")
        .limit(MAX_FOREST_NODES + 1)
        .toArrow()
        .to_pandas()
    )
    if len(nodes) > MAX_FOREST_NODES:
        raise ValueError(f"forest of model {version} exceeds the {MAX_FOREST_NODES}-node limit")
    nodes = nodes.drop_duplicates(["tree_id", "node_id"])
    n_nodes = len(nodes)
    if n_nodes == 0:
        raise LookupError(f"model {version} has no stored forest")
    forest = PackedForest.from_nodes(nodes, feats)
    run = catalog.run(version)
    params: dict[str, str] = {}
    sample_size = None
    threshold = None
    if run:
        raw = run.get("params")
        # Arrow hands a map over as a list of (key, value) pairs.
        params = dict(raw) if isinstance(raw, (dict, list)) else {}
        sample_size = _py(run.get("sample_size"))
        threshold = _py(run.get("score_threshold"))
    if sample_size is None:
        sample_size = int(nodes.loc[nodes["node_id"] == 0, "node_size"].max())
    if threshold is None:
        contamination = params.get("contamination", "auto")
        if contamination != "auto":
            raise ValueError(f"model {version} has no stored score threshold")
        threshold = 0.5
    return AnomalyModel(
        run_id=version,
        features=feats,
        scaler=stats,
        forest=forest,
        sample_size=int(sample_size),
        threshold=float(threshold),
        params=params,
        n_nodes=int(n_nodes),
        requested_run_id=requested,
        run={k: _py(v) for k, v in (run or {}).items() if k != "params" and k != "metrics"},
    )


def new_version() -> str:
    """A fresh model version: 32 hex digits."""
    return uuid.uuid4().hex


def save_model(
    store: ModelStore,
    run_id: str,
    scaler: DataFrame,
    forest: DataFrame,
    run: dict,
    features: Sequence[str] = FEATURES,
    input_example: DataFrame | None = None,
    pca_axes: DataFrame | None = None,
    summary: str | None = None,
) -> str:
    """Write a model's artefacts under `run_id`, then its run record.

    `scaler` has feature, mean, scale, n_rows; `forest` has forest_nodes'
    columns without run_id; `run` holds the run record's other fields.
    """
    spark = store.spark
    tag = F.lit(run_id).alias("run_id")
    store.append("scaler_params", scaler.select(tag, "feature", "mean", "scale", "n_rows"))
    store.append(
        "forest_nodes",
        forest.select(
            tag, "tree_id", "node_id", "depth", "feature", "threshold",
            "left_child", "right_child", "node_size",
        ),
        "run_id",
    )
    store.append("model_versions", spark.createDataFrame([(run_id,)], VERSION_SCHEMA))
    # Everything a run records besides its model, in one append: the feature
    # signature, an input example, the PCA axes and the summary text, as JSON.
    artifacts = [(run_id, "signature", json.dumps([{"name": f, "type": "double"} for f in features]))]
    if input_example is not None:
        artifacts += [(run_id, "input_example", json.dumps(r.asDict())) for r in input_example.select(*features).limit(1).collect()]
    if pca_axes is not None:
        artifacts.append((run_id, "pca_axes", json.dumps([r.asDict() for r in pca_axes.collect()])))
    if summary is not None:
        artifacts.append((run_id, "summary", summary))
    store.append(
        "run_artifacts",
        spark.createDataFrame(artifacts, "run_id string, kind string, content string"),
    )
    record = {f.name: None for f in RUN_SCHEMA.fields}
    record.update(run)
    record["run_id"] = run_id
    store.append("model_runs", spark.createDataFrame([record], RUN_SCHEMA))
    return run_id


def claim(spark: SparkSession, path: str) -> bool:
    """Create the empty file `path`. False if it exists: of several writers that
    try at once, exactly one succeeds."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getUri().getScheme() == "file":
        # Hadoop's local file system looks first and creates then, which isn't one step.
        local = target.toUri().getPath()
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            os.close(os.open(local, os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    try:
        files.create(target, False).close()
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        return False
    return True


def promote_model(store: ModelStore, run_id: str) -> int:
    """Make a stored version current by appending a promotion; returns its seq.

    Refuses a version whose scaler or forest is missing, so promotions always
    follow the version's files. A number is claimed before it is used, so two
    promotions at once get different ones; one that fails leaves a gap.
    """
    if not store.root:
        raise ValueError("this model store is read-only: it has no root folder")
    if run_id not in store.complete_versions():
        raise LookupError(f"version {run_id} has no stored scaler and forest")
    seq = int(store.promotions().agg(F.max("promo_seq")).first()[0] or 0) + 1
    while not claim(store.spark, f"{store.root}/promotion_claims/{seq}"):
        seq += 1
    now = datetime.now(timezone.utc)
    store.append(
        "model_promotions",
        store.spark.createDataFrame([(seq, now, run_id)], PROMOTION_SCHEMA),
    )
    return seq
