"""Allow and block rules for URLs, matched by bit-parallel wildcard automata.

Each byte of each rule maps to one bit of a Shift-And state vector (Baeza-Yates and Gonnet, 1992) that spans as many
64-bit words as the rules need. Consuming one byte of a URL advances all rules at once, and each task vectorizes this
over many URLs. The rules are broadcast in uncompiled form, so no shuffle is needed.

The bit masks use 64 times the memory of their rules, so long rule lists are split into batches in precedence order and
each task builds one automaton at a time. A URL is checked against the next batch only if no earlier rule matched it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.common.arrays import flatten_bytes, sizes_to_offsets, run_start_mask

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_STATES_PER_BATCH = 1 << 16
_STATE_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, applied to paths that start with `path`.

    Host and path may contain wildcards: `?` matches one non-slash byte and `*` any number of them. In paths, `**` also
    matches slashes. The host is matched in lowercase. An empty path matches every URL on the host, even without a path.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")
        if (
            not self.host
            or "/" in self.host
            or "**" in self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(f"{self.name!r} is not a host followed by a path")

    @property
    def name(self) -> str:
        """The rule's identifier in the output."""
        return self.host + self.path

    def globs(self) -> list[bytes]:
        """Return glob patterns for the full canonical URL: a leading dot, the host and the path."""
        host_glob = b"*." + self.host.encode().lower()
        return (
            [host_glob + self.path.encode() + b"**"]
            if self.path
            else [host_glob, host_glob + b"/**"]
        )


class WildcardAutomaton:
    """Matches whole strings against many globs at once.

    Each glob has a start bit plus one bit per literal byte or `?`. A bit is set while the input consumed so far matches
    the glob up to that position. A `*` adds no bit; it adds a self-loop to the preceding bit.
    """

    def __init__(self, globs: Sequence[bytes] | pa.Array) -> None:
        data, offsets = flatten_bytes(pa.array(globs, pa.large_binary()))
        is_star = data == ord("*")
        is_any = data == ord("?")
        start_bits = sizes_to_offsets(~is_star)[offsets] + np.arange(len(offsets))
        bits = np.cumsum(~is_star) + np.repeat(np.arange(len(globs)), np.diff(offsets))
        self._words = start_bits[-1] // 64 + 1
        self._last_bits = start_bits[1:] - 1
        self._start, self._accept = self._vector(start_bits[:-1]), self._vector(
            self._last_bits
        )

        star_bits = bits[is_star]
        not_slash = np.arange(256)[:, None] != ord("/")
        self._stay = self._vector(star_bits) * not_slash | self._vector(
            star_bits[~run_start_mask(star_bits)]
        )
        self._enter = self._vector(bits[is_any]) * not_slash
        is_literal = ~is_star & ~is_any
        np.bitwise_or.at(
            self._enter,
            (data[is_literal], bits[is_literal] // 64),
            _bit_masks(bits[is_literal]),
        )

    def _vector(self, bits: np.ndarray) -> np.ndarray:
        vector = np.zeros(self._words, np.uint64)
        np.bitwise_or.at(vector, bits // 64, _bit_masks(bits))
        return vector

    def first_matches(self, strings: pa.Array) -> Iterator[pa.Array]:
        """Yield the index of each string's first matching glob, or null if none matches, in consecutive batches."""
        batch_size = _STATE_WORDS_PER_BATCH // self._words + 1
        for start in range(0, len(strings), batch_size):
            accepted = (
                self._run(*flatten_bytes(strings[start : start + batch_size]))
                & self._accept
            )
            word_idx = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_idx)), word_idx]
            lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
            yield pa.array(
                np.searchsorted(self._last_bits, lowest_set_bit),
                pa.int32(),
                mask=bits == 0,
            )

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each string's final state vector. Sorting by length keeps the active strings in a trailing slice."""
        order = np.argsort(np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        states = np.tile(self._start, (len(order), 1))
        for pos, num_finished in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            active = states[num_finished:]
            byte = data[starts[num_finished:] + pos]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self._stay[byte]
            active |= shifted & self._enter[byte]
        return states[np.argsort(order)]


def _bit_masks(bits: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (bits % 64).astype(np.uint64)


def first_matching_glob(globs: pa.Array, strings: pa.Array) -> np.ndarray:
    """Return the index of each string's first matching glob, or `len(globs)` if none. Globs are matched in batches."""
    offsets = flatten_bytes(globs)[1]
    batch_starts = np.flatnonzero(
        run_start_mask((offsets[:-1] + np.arange(len(globs))) // _STATES_PER_BATCH)
    )
    glob_indices = np.full(len(strings), len(globs))
    unmatched = np.arange(len(strings))
    for start, end in pairwise([*batch_starts, len(globs)]):
        if not len(unmatched):
            break
        matches = pa.concat_arrays(
            list(
                WildcardAutomaton(globs[start:end]).first_matches(
                    strings.take(unmatched)
                )
            )
        )
        is_match = matches.is_valid().to_numpy(zero_copy_only=False)
        glob_indices[unmatched[is_match]] = start + matches.drop_null().to_numpy()
        unmatched = unmatched[~is_match]
    return glob_indices


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    fallbacks: Iterable[UrlRule] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, fallback) for every (page_id, url) row, including duplicates.

    The host follows the first `://` and ends at `/`, `?` or `#`, with ASCII letters lowercased; the path then ends at
    `?` or `#`. Both are empty if the URL is null or has no `://`. The longest match in `rules` takes precedence; ties
    go to block rules, then to the rule listed first. If no rule matches, `fallbacks` are evaluated the same way, and
    `default` applies if nothing matches. The `rule` or `fallback` column holds the name of the rule that was applied.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {default!r}")
    globs, outcomes = [], []
    for field_name, rule_set in (("rule", rules), ("fallback", fallbacks)):
        for rule in sorted(
            rule_set, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        ):
            globs += rule.globs()
            outcomes += [{field_name: rule.name, "verdict": rule.verdict}] * len(
                rule.globs()
            )
    outcome_type = pa.struct(
        [(name, pa.string()) for name in ("rule", "verdict", "fallback")]
    )
    ranked_rules = pa.array(globs, pa.large_binary()), pa.array(
        [*outcomes, {"verdict": default}], outcome_type
    )
    broadcast_rules = pages.sparkSession.sparkContext.broadcast(ranked_rules)

    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns, decisions = broadcast_rules.value
        return (decisions.take(first_matching_glob(patterns, urls)) for urls in batches)

    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    parsed_df = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    match_udf = F.arrow_udf(match_rules, "rule string, verdict string, fallback string")
    canonical_url = F.concat(F.lit("."), "host", "path")
    return parsed_df.withColumn("decision", match_udf(canonical_url)).select(
        "page_id", "host", "path", "decision.*"
    )
