"""Save and load fitted state: dictionaries, scalers and models.

Fitted state is a dataclass decorated with :func:`storable`. Plain fields are stored in one JSON file, arrays in
one NumPy archive and DataFrames in Parquet tables. Nothing is pickled, so loading never executes stored code.
"""

import dataclasses
import io
import json
from typing import Any, TypeVar
from zipfile import BadZipFile

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from parcelcast.sources import files
from parcelcast.sources.publish import current_version, new_version

State = TypeVar("State")

_METADATA_FILE = "state.json"
_ARRAYS_FILE = "arrays.npz"
_storable_types: dict[str, type] = {}


class ArtifactError(RuntimeError):
    """Raised when an artifact required for scoring is missing or unreadable."""


def storable(cls: type[State]) -> type[State]:
    """Register a dataclass for serialization and deserialization."""
    _storable_types[cls.__name__] = cls
    return cls


def save_fitted(spark: SparkSession, state: Any, folder: str) -> None:
    """Serialize ``state`` recursively and publish it as a single new version of ``folder``."""
    arrays: dict[str, np.ndarray] = {}
    with new_version(spark, folder) as path:
        metadata = _serialize(state, "state", path, arrays)
        archive = io.BytesIO()
        np.savez_compressed(archive, **arrays)
        files.write_bytes(spark, f"{path}/{_ARRAYS_FILE}", archive.getvalue())
        files.write_bytes(
            spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata, indent=2).encode()
        )


def load_fitted(spark: SparkSession, expected_type: type[State], folder: str) -> State:
    """Load the current version of ``folder``, which must contain an instance of ``expected_type``."""
    try:
        path = current_version(spark, folder)
        metadata = json.loads(files.read_bytes(spark, f"{path}/{_METADATA_FILE}"))
        arrays = dict(
            np.load(io.BytesIO(files.read_bytes(spark, f"{path}/{_ARRAYS_FILE}")))
        )
        state = _deserialize(spark, metadata, path, arrays)
    except (
        OSError,
        ValueError,
        KeyError,
        TypeError,
        BadZipFile,
        Py4JJavaError,
        PySparkException,
    ) as error:
        raise ArtifactError(
            f"cannot load {expected_type.__name__} from {folder}"
        ) from error
    if not isinstance(state, expected_type):
        raise ArtifactError(
            f"{folder} holds {type(state).__name__}, not {expected_type.__name__}"
        )
    return state


def _serialize(
    value: Any, name: str, path: str, arrays: dict[str, np.ndarray]
) -> dict[str, Any]:
    if isinstance(value, np.ndarray):
        arrays[name] = value
        return {"array": name}
    if isinstance(value, DataFrame):
        value.write.parquet(f"{path}/{name}")
        return {"table": name}
    if isinstance(value, dict) and any(
        isinstance(item, np.ndarray) for item in value.values()
    ):
        return {
            "items": {
                key: _serialize(item, f"{name}.{key}", path, arrays)
                for key, item in value.items()
            }
        }
    if type(value) in _storable_types.values():
        fields = {
            field.name: _serialize(
                getattr(value, field.name), f"{name}.{field.name}", path, arrays
            )
            for field in dataclasses.fields(value)
        }
        return {"class": type(value).__name__, "fields": fields}
    return {"value": value}


def _deserialize(
    spark: SparkSession, entry: dict[str, Any], path: str, arrays: dict[str, np.ndarray]
) -> Any:
    if "array" in entry:
        return arrays[entry["array"]]
    if "table" in entry:
        return spark.read.parquet(f"{path}/{entry['table']}")
    if "items" in entry:
        return {
            key: _deserialize(spark, item, path, arrays)
            for key, item in entry["items"].items()
        }
    if "class" in entry:
        fields = {
            name: _deserialize(spark, field, path, arrays)
            for name, field in entry["fields"].items()
        }
        return _storable_types[entry["class"]](**fields)
    return tuple(entry["value"]) if isinstance(entry["value"], list) else entry["value"]
