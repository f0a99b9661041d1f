"""A key-value store kept as one file per key, standing in for a server in the tests."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile


class DirectoryKeyValueStore:
    """A key-value store kept as one file per key under ``root``.

    Each ``set`` replaces the key's file atomically, so concurrent writers
    and reruns are safe.  A file is named by the hash of its key and holds
    the key and its value, so keys may be of any length.
    """

    def __init__(self, root: str) -> None:
        self.root = root
        os.makedirs(root, exist_ok=True)

    def _path(self, key: str) -> str:
        return os.path.join(self.root, hashlib.sha256(key.encode()).hexdigest())

    def set(self, key: str, value: str) -> None:
        fd, tmp = tempfile.mkstemp(dir=self.root, prefix=".tmp-")
        with os.fdopen(fd, "w", encoding="utf-8") as fh:
            json.dump([key, value], fh)
        os.replace(tmp, self._path(key))

    def mset(self, mapping: dict[str, str]) -> None:
        for k, v in mapping.items():
            self.set(k, v)

    def get(self, key: str) -> str | None:
        try:
            return self._read(self._path(key))[1]
        except FileNotFoundError:
            return None

    def items(self) -> list[tuple[str, str]]:
        names = [name for name in os.listdir(self.root) if not name.startswith(".tmp-")]
        return sorted(self._read(os.path.join(self.root, name)) for name in names)

    @staticmethod
    def _read(path: str) -> tuple[str, str]:
        with open(path, encoding="utf-8") as fh:
            key, value = json.load(fh)
        return key, value

    def close(self) -> None:
        return None
