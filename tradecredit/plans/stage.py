"""Decorator for plan stages that are built lazily and cached."""

import threading
from functools import cached_property
from typing import Any


class stage(cached_property):
    """A thread-safe cached property that is computed only once under concurrent access."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
