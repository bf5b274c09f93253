"""Incremental computation and verification of payload digests."""

import hashlib
from base64 import b32encode

DIGEST_LABEL = "sha256:"

_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class RunningDigest:
    """Incremental SHA-256 of a payload, plus any hash needed to verify ``declared_digest``."""

    def __init__(self, declared_digest: str | None):
        label, _, value = (declared_digest or "").lower().partition(":")
        algorithm = label.replace("-", "")
        self._declared = value.rstrip("=")
        self._checked = algorithm if algorithm in _ALGORITHMS else None
        self._hashes = {
            name: hashlib.new(name) for name in {"sha256", self._checked or "sha256"}
        }

    def update(self, data: bytes) -> None:
        """Update each hash with the next chunk."""
        for hasher in self._hashes.values():
            hasher.update(data)

    def sha256(self) -> str:
        """Return the SHA-256 of the chunks so far as lowercase hex."""
        return self._hashes["sha256"].hexdigest()

    def contradicts_declared(self) -> bool:
        """Return whether a declared hex or Base32 digest differs from the computed one."""
        if self._checked is None:
            return False
        actual = self._hashes[self._checked].digest()
        if len(self._declared) == len(actual.hex()):
            return self._declared != actual.hex()
        base32 = b32encode(actual).decode().lower().rstrip("=")
        return len(self._declared) == len(base32) and self._declared != base32
