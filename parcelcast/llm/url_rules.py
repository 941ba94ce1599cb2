"""URL allow and block rules, including a default rule set.

A rule is a regular expression matched against an address: a URL's lower-cased host, its path and its query.
It also lists the complete tokens that every matching address must contain, one of which is used as its index key.
"""

import re
from dataclasses import dataclass
from typing import Literal

type Verdict = Literal["allow", "block"]

TOKEN_CHARACTERS = "a-z0-9"

_START_OF_HOST_OR_SUBDOMAIN = r"^(?:[^/?]*\.)?"
_WILDCARDS = {"*": "(?s:.*)", "^": f"(?:^|[^A-Z{TOKEN_CHARACTERS}]|$)"}

# Page categories with little useful training text, as patterns for ``build_pattern_rule``.
_BLOCKED_PATTERNS = {
    "gambling": (
        "^casino^",
        "^casinos^",
        "^free^bets^",
        "^betting^",
        "^online^poker^",
        "^jackpot^",
    ),
    "adult": ("||adult^", "^porn^", "^xxx^", "^escorts^"),
    "pill shops": ("^cheap*^pills^", "^viagra^", "^no^prescription^"),
    "advertising": ("||ads^", "||adserver^", "||tracking^", "/click?*^campaign="),
    "link farms": ("||spam^", "^link^farm^", "^buy^backlinks^"),
    "forms": ("/wp-login.php^", "/login?", "/cart?", "^sessionid="),
    "downloads": (".exe|", ".apk|", ".iso|", ".torrent|"),
}
_EXCEPTION_PATTERNS = ("^adult^education^", "^gambling^addiction^", "/wiki/")


@dataclass(frozen=True)
class UrlRule:
    """Applies ``verdict`` to addresses matching ``regex``, unless a rule with higher ``priority`` also matches."""

    name: str
    verdict: Verdict
    regex: str
    tokens: frozenset[str]
    priority: int

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"rule {self.name!r} must allow or block")


def build_site_rule(verdict: Verdict, site: str) -> UrlRule:
    """A rule such as ``example.org/es/``, for a host, its subdomains and the paths that start with the given one.

    A longer site rule outranks a shorter one, and all outrank the pattern rules.
    """
    host, slash, path = site.partition("/")
    literal = host.lower() + slash + path
    regex = (
        _START_OF_HOST_OR_SUBDOMAIN
        + re.escape(literal)
        + ("" if slash else "(?:[/?]|$)")
    )
    return UrlRule(
        site, verdict, regex, _extract_complete_tokens(f".{host}/{path}"), len(site)
    )


def build_pattern_rule(verdict: Verdict, pattern: str) -> UrlRule:
    """Build a case-insensitive rule that matches anywhere in an address.

    ``*`` matches any text, and ``^`` matches the start or end of the address or a non-alphanumeric character.
    A leading ``||`` anchors the rule at the start of the host or a subdomain, and a trailing ``|`` at the end.
    """
    body = "".join(map(_as_regex, pattern.removeprefix("||").removesuffix("|")))
    regex = (
        _START_OF_HOST_OR_SUBDOMAIN * pattern.startswith("||")
        + body
        + "$" * pattern.endswith("|")
    )
    return UrlRule(
        pattern,
        verdict,
        regex,
        frozenset().union(*map(_extract_complete_tokens, pattern.split("*"))),
        0,
    )


def build_default_pattern_rules() -> list[UrlRule]:
    """Build rules blocking gambling, adult, spam and non-prose pages, with exceptions for informational pages."""
    blocklist = [
        build_pattern_rule("block", pattern)
        for patterns in _BLOCKED_PATTERNS.values()
        for pattern in patterns
    ]
    return blocklist + [
        build_pattern_rule("allow", pattern) for pattern in _EXCEPTION_PATTERNS
    ]


def _as_regex(character: str) -> str:
    if character.isascii() and character.isalpha():
        return f"[{character}{character.swapcase()}]"
    return _WILDCARDS.get(character) or re.escape(character)


def _extract_complete_tokens(literal: str) -> frozenset[str]:
    """Extract tokens delimited on both sides. A token at either end may match only part of an address token."""
    return frozenset(
        token.lower()
        for token in re.split(f"[^A-Z{TOKEN_CHARACTERS}]", literal)[1:-1]
        if token
    )
