"""Regex rules for secret detection."""

from __future__ import annotations

import hashlib
import re
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost non-overlapping matches, skipping those whose `group` is shorter than `min_chars`.

    The pattern must be compatible with both Python and RE2. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_chars
        ]


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Standard formats: PEM private key headers, JSON Web Tokens and passwords embedded in URLs.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    # A bare JWT header is matched and then filtered out. Failing the match would rescan it from every "eyJ" it contains.
    SecretRule(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,}(\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,})?",
        1,
    ),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]{4,}@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
