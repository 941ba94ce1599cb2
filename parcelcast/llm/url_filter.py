"""URL filtering against large rule sets using an inverted index.

Each rule is indexed by whichever of its tokens is rarest in the corpus. A URL's tokens are used to look up
candidate rules, and only those regular expressions are evaluated. The pages are never shuffled.
"""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    split,
    translate,
)

from parcelcast.llm.url_rules import TOKEN_CHARACTERS, UrlRule, Verdict
from parcelcast.runtime import ship_library, create_small_df

MAX_RULES = 1_000_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_SEPARATOR_PATTERN = f"[^{TOKEN_CHARACTERS}]+"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lower-cased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty without ``://``."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


@dataclass(frozen=True)
class UrlFilter:
    """URL ``rules`` in ascending precedence, with an inverted index from ``tokens`` to the rule IDs in ``filed``."""

    rules: Sequence[UrlRule]
    tokens: pa.Array
    filed: pa.ListArray
    unfiled: Sequence[int]

    @classmethod
    def indexed_for(cls, pages: DataFrame, rules: Sequence[UrlRule]) -> Self:
        """Index up to ``MAX_RULES`` rules, each by its token that appears in the fewest URLs across all ``pages``.

        At equal priority, allow rules override block rules. Rules with no complete token are checked on every URL.
        """
        if len(rules) > MAX_RULES:
            raise ValueError(
                f"every task holds the rules, so there may be at most {MAX_RULES}"
            )
        ordered = sorted(
            rules, key=lambda rule: (rule.priority, rule.verdict == "allow", rule.name)
        )
        rule_counts = Counter(token for rule in ordered for token in rule.tokens)
        rule_tokens = create_small_df(
            pages.sparkSession, zip(rule_counts), "token string"
        )
        tokens = pages.select(
            explode(
                array_distinct(
                    split(_ascii_lower(_normalised_address()), _SEPARATOR_PATTERN)
                )
            ).alias("token")
        )
        url_counts = Counter(
            dict(
                tokens.join(broadcast(rule_tokens), "token")
                .groupBy("token")
                .count()
                .collect()
            )
        )

        index: dict[str | None, list[int]] = {}
        for rule_id, rule in enumerate(ordered):
            rarest = min(
                rule.tokens,
                key=lambda token: (url_counts[token], rule_counts[token], token),
                default=None,
            )
            index.setdefault(rarest, []).append(rule_id)
        unindexed = index.pop(None, [])
        return cls(
            ordered,
            pa.array(index, pa.string()),
            pa.array(index.values(), pa.list_(pa.int64())),
            unindexed,
        )

    def judge(self, pages: DataFrame, default: Verdict = "allow") -> DataFrame:
        """Add or replace ``host``, ``path``, ``rule`` (the name of the highest-precedence match) and ``verdict``.

        If no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or has no
        ``://`` gets an empty host and path. Matching takes linear time in the URL length. All rows, including
        duplicates, and all other columns are preserved.
        """
        ship_library(pages.sparkSession)

        @arrow_udf("struct<rule string, verdict string>")
        def evaluate_rules(addresses: pa.Array) -> pa.Array:
            rule_ids = self.winners(addresses).dictionary_encode()
            outcomes = [
                (self.rules[i].name, self.rules[i].verdict)
                for i in rule_ids.dictionary.to_pylist()
            ]
            return pa.array(
                outcomes, pa.struct({"rule": pa.string(), "verdict": pa.string()})
            ).take(rule_ids.indices)

        url = col("url")
        decision = evaluate_rules(_normalised_address())
        decision_columns = {
            "rule": decision["rule"],
            "verdict": coalesce(decision["verdict"], lit(default)),
        }
        return pages.withColumns(
            {"host": extract_host(url), "path": extract_path(url), **decision_columns}
        )

    def winners(self, addresses: pa.Array) -> pa.Array:
        """Return the ID of the highest-precedence rule matching each address, or null if none matches."""
        best_rule_ids = np.full(len(addresses), -1)
        for rule_id, rows in self.candidates(addresses):
            is_match = pc.match_substring_regex(
                addresses.take(rows), self.rules[rule_id].regex
            )
            np.maximum.at(
                best_rule_ids, rows[is_match.to_numpy(zero_copy_only=False)], rule_id
            )
        return pa.array(best_rule_ids, mask=best_rule_ids < 0)

    def candidates(self, addresses: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate rule's ID with the row indices of the addresses it could match."""
        tokens = pc.split_pattern_regex(pc.ascii_lower(addresses), _SEPARATOR_PATTERN)
        postings = self.filed.take(pc.index_in(tokens.flatten(), self.tokens))
        rows = (
            pc.list_parent_indices(tokens)
            .take(pc.list_parent_indices(postings))
            .to_numpy()
        )
        rule_ids, rows = np.divmod(
            np.unique((postings.flatten().to_numpy() << 32) + rows), 2**32
        )
        rule_ids, starts = np.unique(rule_ids, return_index=True)
        yield from zip(rule_ids, np.split(rows, starts)[1:], strict=True)
        yield from ((rule_id, np.arange(len(addresses))) for rule_id in self.unfiled)


def _normalised_address() -> Column:
    url = col("url")
    return concat(extract_host(url), extract_path(url), _extract_url_part(url, 3))


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
