"""Broadcasting class definitions to the executors once per run instead of on every pass.

The package's classes are pickled by value, which takes tens of milliseconds each time. That is
negligible for a single job, but training runs more than a thousand jobs.
"""

import gc
import io
import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext, cloudpickle

_PACKAGE = __name__.partition(".")[0]
# At the start of a task, this many tracked objects can only come from imported libraries.
_GC_FREEZE_THRESHOLD = 30_000

Value = TypeVar("Value")


class BroadcastClassRegistry:
    """Broadcasts the package's classes so that pickled values can reference them by id."""

    def __init__(self, sc: SparkContext):
        self._context = sc
        self._numbers = {}
        self._shared = None
        self._lasting = []

    def pack(self, value: Value, lasting: bool = False) -> Callable[[], Value]:
        """Serialize ``value`` and return a lightweight closure that deserializes it in a task.

        A value that stays in an RDD lineage would be resent with every later job. Set ``lasting``
        to broadcast it instead; the broadcast lives until ``release`` is called.
        """
        class_ids = self._numbers
        n_broadcast_classes = len(self._numbers)
        stream = io.BytesIO()

        class RegistryPickler(cloudpickle.CloudPickler):
            def persistent_id(self, obj: object) -> int | None:
                is_package_class = isinstance(obj, type) and obj.__module__.startswith(
                    f"{_PACKAGE}."
                )
                return (
                    class_ids.setdefault(obj, len(class_ids))
                    if is_package_class
                    else None
                )

        RegistryPickler(stream).dump(value)
        if len(class_ids) > n_broadcast_classes:
            self._shared = self._context.broadcast(_PickleByValue(list(class_ids)))
        broadcast_classes, payload = self._shared, stream.getvalue()
        if lasting:
            payload = self._context.broadcast(payload)
            self._lasting.append(payload)

        def load_value() -> Value:
            _exclude_libraries_from_gc()

            class RegistryUnpickler(pickle.Unpickler):
                def persistent_load(self, class_id: int) -> type:
                    return broadcast_classes.value[class_id]

            return RegistryUnpickler(
                io.BytesIO(payload.value if lasting else payload)
            ).load()

        return load_value

    def release(self) -> None:
        """Destroy the broadcasts of values packed with ``lasting=True``."""
        while self._lasting:
            self._lasting.pop().destroy()


def _exclude_libraries_from_gc() -> None:
    """Freeze library objects so the garbage collection after each task doesn't rescan them."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle classes by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
