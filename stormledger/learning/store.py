"""Versioned model storage in the warehouse. A marker file ensures partially written models are never loaded."""

import time
from collections.abc import Callable

from stormledger.sources.files import FileSystem
from stormledger.sources.warehouse import Warehouse

_READY_MARKER = ".ready"


def save_model(
    warehouse: Warehouse, name: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` with a new version directory, then mark it as the model's current version."""
    version_dir = warehouse.path(f"models/{name}/{time.time_ns():020d}")
    write_fn(version_dir)
    FileSystem(warehouse.spark, version_dir).create_text(
        version_dir + _READY_MARKER, ""
    )


def get_model_path(warehouse: Warehouse, name: str) -> str:
    """Return the directory of the model's latest complete version."""
    model_dir = warehouse.path(f"models/{name}")
    marker = FileSystem(warehouse.spark, model_dir).last_name(
        f"{model_dir}/*{_READY_MARKER}"
    )
    if marker is None:
        raise FileNotFoundError(
            f"no model has been saved at {model_dir}; train it first"
        )
    return f"{model_dir}/{marker.removesuffix(_READY_MARKER)}"
