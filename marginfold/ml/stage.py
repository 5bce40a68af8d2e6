"""Shared base class and helpers for ML pipeline stages."""

from __future__ import annotations

from typing import Any, ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLWriter,
)

from marginfold.runtime import create_small_dataframe


def param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class ParamsStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that stores all its state in JSON-serialisable params, so Spark can copy, save and load it.

    Params are passed as keyword arguments and read as ``stage["name"]``.
    """

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**kwargs)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def settings(self) -> dict[str, Any]:
        """Return the values of all params that are set or have a default, keyed by name."""
        return {key.name: value for key, value in self.extractParamMap().items()}

    def write(self) -> MLWriter:
        return _StageWriter(self)


class _StageWriter(DefaultParamsWriter):
    """Writes the same metadata as `DefaultParamsWriter` without starting a Python worker on every cluster core."""

    def saveImpl(self, path: str) -> None:
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        create_small_dataframe(
            self.sparkSession, [(metadata,)], "value string"
        ).write.text(f"{path}/metadata")
