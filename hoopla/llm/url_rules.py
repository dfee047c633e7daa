"""URL filters: all wildcard rules are matched at once against each canonical URL.

The rules form one automaton whose states are bits, packed into 64-bit masks.  A step shifts the active states
and keeps those whose rule goes on with the URL's next byte, so the cost of a byte does not depend on the number
of rules that share a mask; numpy takes the step for all URLs of a batch together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopla.llm.word_arrays import map_texts, text_buffer


@dataclass(frozen=True)
class HostRule:
    """Allows or blocks a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


#: Rules for hosts; of those that fit, the longest decides.
HOST_RULES = (
    HostRule("block", "net", "/"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)

#: URLs that no host rule fits are blocked if one of these fits: account, shop and advertising pages.
BLOCKED_GLOBS = ("*/login/**", "*/wp-admin/**", "*/cart/**", "*/ads/**", ".ads.*/**", ".adserver.*/**")


class GlobAutomaton:
    """Bit masks of several glob rules.

    ``*`` stands for any run without a slash and ``**`` for any run at all; a rule must fit a whole text.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        steps: list[tuple[int, int]] = []  # (state, byte) pairs that enter a state
        loops: list[tuple[int, bool]] = []  # states that stay active, and whether over slashes too
        starts, ends, state = [], [], 0
        for glob in globs:
            starts.append(state)
            raw, at = glob.encode(), 0
            while at < len(raw):
                if raw[at : at + 2] == b"**":
                    loops.append((state, True))
                    at += 2
                elif raw[at : at + 1] == b"*":
                    loops.append((state, False))
                    at += 1
                else:
                    state += 1
                    steps.append((state, raw[at]))
                    at += 1
            ends.append(state)
            state += 1
        self.width = (state + 63) // 64
        bits = lambda states: self._pack(np.array(states, np.int64))
        self.start = bits(starts)
        self.ends = np.array(ends, np.int64)
        self.enter = np.zeros((256, self.width), np.uint64)
        self.stay = np.zeros((256, self.width), np.uint64)
        for byte in range(256):
            self.enter[byte] = bits([s for s, b in steps if b == byte])
            self.stay[byte] = bits([s for s, slashes in loops if slashes or byte != ord("/")])

    def _pack(self, states: np.ndarray) -> np.ndarray:
        out = np.zeros(self.width, np.uint64)
        np.bitwise_or.at(out, states >> 6, np.uint64(1) << (states & 63).astype(np.uint64))
        return out

    def fits(self, column: pa.Array) -> np.ndarray:
        """Which rule fits which text: one row per text, one column per rule."""
        data, offsets = text_buffer(column)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begin, lengths = offsets[:-1][order], lengths[order]
        active = np.tile(self.start, (len(order), 1))
        for at in range(int(lengths[0]) if len(lengths) else 0):
            live = int(np.searchsorted(-lengths, -at, "left"))  # texts longer than ``at``
            byte = data[begin[:live] + at]
            now = active[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            active[:live] = (moved & self.enter[byte]) | (now & self.stay[byte])
        out = np.empty((len(order), len(self.ends)), bool)
        out[order] = (active[:, self.ends >> 6] >> (self.ends & 63).astype(np.uint64)) & np.uint64(1) == 1
        return out


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_target(host: str, path: str) -> str:
    """What the globs see: no user, port or final dot in the host, plain letters decoded and dot segments resolved."""
    host = re.sub(r":[0-9]*$", "", host.rpartition("@")[2]).rstrip(".")
    plain = lambda m: c if re.fullmatch(r"[A-Za-z0-9._~-]", c := chr(int(m[1], 16))) else m[0].upper()
    parts, kept = re.sub("%([0-9A-Fa-f]{2})", plain, path).split("/"), []
    for part in parts[1:]:
        if part == "..":
            kept = kept[:-1]
        elif part != ".":
            kept.append(part)
    if parts[-1] in (".", ".."):
        kept.append("")
    return "/".join([f".{host}{parts[0]}", *kept])


def _canonical(targets: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
    """Targets of a batch; only those with a user, port, percent code or dot segment are made anew."""
    other = pc.match_substring_regex(targets, r"[%@:]|/\.|\./")
    if not pc.any(other).as_py():
        return targets
    changed = [canonical_target(h, p) for h, p in zip(hosts.filter(other).to_pylist(), paths.filter(other).to_pylist(), strict=True)]
    return pc.replace_with_mask(targets, other, pa.array(changed, targets.type))


def filter_urls(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    rules: Sequence[HostRule] = HOST_RULES,
    blocked: Sequence[str] = BLOCKED_GLOBS,
) -> DataFrame:
    """Judge every URL: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``glob``.

    ``rule`` names the longest host rule that fits, and decides the verdict.  Without one, ``verdict`` is block
    if a glob of ``blocked`` fits the canonical URL (the first is returned as ``glob``), else allow.  A null URL or one without
    ``://`` has an empty host and path and is allowed.  Repeated rows are judged each; other columns are not read.
    """
    rows = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rows = rows.withColumn("target", F.concat(F.lit("."), "host", "path"))
    ranked = sorted(rules, key=lambda r: -len(r.name))
    made: list[tuple[GlobAutomaton, GlobAutomaton]] = []

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        hosts, globs = made[0] if made else (GlobAutomaton([r.glob for r in ranked]), GlobAutomaton(blocked))
        made[:] = [(hosts, globs)]
        first = lambda part, names: [
            names[i] if any_fits else None for i, any_fits in zip(part.argmax(1).tolist(), part.any(1).tolist(), strict=True)
        ]
        none = [None] * batch.num_rows
        rule = first(hosts.fits(batch.column(3)), ranked) if ranked else none
        glob = first(globs.fits(_canonical(batch.column(3), batch.column(1), batch.column(2))), blocked) if blocked else none
        glob = [None if r else g for r, g in zip(rule, glob, strict=True)]
        verdict = [r.verdict if r else "block" if g else "allow" for r, g in zip(rule, glob, strict=True)]
        text = lambda values: pa.array(values, pa.string())
        columns = [*batch.columns[:3], text([r.name if r else None for r in rule]), text(verdict), text(glob)]
        return pa.RecordBatch.from_arrays(columns, ["key", "host", "path", "rule", "verdict", "glob"])

    schema = "host string, path string, rule string, verdict string, glob string"
    return map_texts(rows, "target", compute, schema).withColumnRenamed("key", key)
