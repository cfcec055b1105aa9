"""Shared base class and helpers for the library's ``pyspark.ml`` estimators and models."""

from collections.abc import Callable

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def param(name: str, doc: str, type_converter: Callable | None = None) -> Param:
    """Declare a pipeline stage parameter."""
    return Param(Params._dummy(), name, doc, type_converter)


class ParamsStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage whose only state is its params, passed as keyword arguments and persisted as JSON."""

    defaults: dict = {}

    def __init__(self, **values):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**values)
