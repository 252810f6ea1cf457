"""Base classes for pipeline stages, with keyword settings and JSON/Parquet persistence."""

from types import SimpleNamespace
from typing import Any

from pyspark.ml.param import Param, Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formlearn.sources.storage import read_json, write_json, write_tables

# Spark's pipeline reader resolves a stage's class from this file.
_METADATA = "metadata/part-00000"


class Setting(Param):
    """A `Param` with a default value, named after the class attribute it is assigned to."""

    def __init__(self, doc: str, default: Any = None):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLWritable, MLReadable):
    """A stage configured by keyword arguments. Fitted stages also persist tables and state."""

    def __init__(self, **settings: Any):
        super().__init__()
        self._setDefault(**{param.name: param.default for param in self.params})
        self._set(**settings)

    @property
    def settings(self) -> SimpleNamespace:
        """The current value of every setting, exposed as attributes."""
        return SimpleNamespace(
            **{param.name: self.getOrDefault(param) for param in self.params}
        )

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)

    def _tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the fitted tables to save as Parquet."""
        return {}

    def _facts(self) -> dict[str, Any]:
        """Return lightweight fitted state, excluding settings, to save as JSON."""
        return {}

    @classmethod
    def _restore(
        cls, settings: dict, tables: dict[str, DataFrame], state: dict
    ) -> "Stage":
        return cls(**tables, **state, **settings)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        """Save the stage, writing the metadata last so that a partial save cannot be loaded."""
        spark, stage = self.sparkSession, self._stage
        tables = stage._tables(spark)
        if tables:
            write_tables(path, **tables)
        metadata = {
            "class": _class_name(type(stage)),
            "uid": stage.uid,
            "sparkVersion": spark.version,
            "paramMap": vars(stage.settings),
            "facts": stage._facts(),
            "schemas": {
                name: table.schema.jsonValue() for name, table in tables.items()
            },
        }
        write_json(spark, f"{path}/{_METADATA}", metadata)


class _StageReader(MLReader):
    def __init__(self, stage_class: type[Stage]):
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        metadata = read_json(spark, f"{path}/{_METADATA}")
        if metadata["class"] != _class_name(self._stage_class):
            raise TypeError(
                f"{path} holds a {metadata['class']}, not a {self._stage_class.__name__}"
            )
        tables = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{name}"
            )
            for name, schema in metadata["schemas"].items()
        }
        stage = self._stage_class._restore(
            metadata["paramMap"], tables, metadata["facts"]
        )
        return stage._resetUid(metadata["uid"])


def _class_name(stage_class: type) -> str:
    return f"{stage_class.__module__}.{stage_class.__name__}"
