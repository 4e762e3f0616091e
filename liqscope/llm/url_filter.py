"""Which URLs a crawl keeps: host and path rules, and a learned filter where no rule speaks.

The filter is a logistic regression on hashed character n-grams of host and path. It is fitted on a small
labelled table of URLs and weighs a URL by its n-grams alone, so pages are judged before they are fetched.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liqscope.llm import texts, url_examples

#: Lengths of the n-grams, and the number of weights that their hashes share.
LENGTHS = (2, 3, 4)
SLOTS = 1 << 16
#: Penalty on the squared weights, for each example.
PENALTY = 3e-5
#: Expected share of unwanted URLs. The labelled table holds as many of them as of others; a crawl does not.
PRIOR = 0.2
#: Digits say nothing about a page, so all count as one.
PLAIN = texts.LOWER.copy()
PLAIN[48:58] = 48

Rule = tuple[str, str, str]  # verdict, host, path
#: Top-level and example domains are open, with some language sections closed.
RULES: tuple[Rule, ...] = (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty without a `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The (verdict, rule) that fits a URL and is longest, or null; of two equally long ones that of the longer host.

    A rule fits its host and all subdomains, for paths that start with its own.
    """
    fits = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), len(r[1]))):
        found = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        fits = F.when(found, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(fits)
    return fits


def _grams(urls: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(slots of all n-grams, row of each, rows) of blocks of `host path` strings, each with its ends marked."""
    for start, stop, data, offsets in texts.blocks(urls):
        data = PLAIN[data].astype(np.uint64) + np.uint64(1)
        row = np.repeat(np.arange(stop - start), np.diff(offsets))
        slots, rows = [], []
        for n in LENGTHS:
            last = max(0, len(data) - n + 1)
            inside = row[:last] == row[n - 1:]
            value = reduce(lambda a, i: (a << np.uint64(9)) | data[i:last + i], range(n), np.full(last, n, np.uint64))
            slots.append((texts.mix(value[inside]) % np.uint64(SLOTS)).astype(np.int64))
            rows.append(row[:last][inside])
        yield np.concatenate(slots), np.concatenate(rows), stop - start


@dataclass(frozen=True)
class UrlModel:
    """Weights of the n-grams' slots, and what a URL without n-grams scores."""

    weights: np.ndarray
    bias: float

    def probability(self, urls: pa.Array) -> np.ndarray:
        """How likely each `host path` string is to be unwanted."""
        found = [np.zeros(0)]
        for slots, rows, count in _grams(urls):
            many = np.maximum(1, np.bincount(rows, minlength=count))
            found.append(np.bincount(rows, self.weights[slots], count) / np.sqrt(many) + self.bias)
        return 1 / (1 + np.exp(-np.concatenate(found)))


def split_url(url: str) -> tuple[str, str]:
    """Host and path of a labelled URL, by the rules of `host_and_path`."""
    _, mark, rest = url.partition("://")
    before = rest.split("#")[0].split("?")[0] if mark else ""
    host, slash, path = before.partition("/")
    return host.lower(), slash + path


def train(blocked: Iterable[str], allowed: Iterable[str], penalty: float = PENALTY, prior: float = PRIOR) -> UrlModel:
    """Fit the filter on a small table of unwanted and wanted URLs; without any, every URL is wanted.

    Newton's method runs on the similarities between the examples, so its cost depends on their number only.
    """
    blocked, allowed = list(blocked), list(allowed)
    if not blocked or not allowed:
        return UrlModel(np.zeros(SLOTS), 30.0 if blocked else -30.0)
    urls = pa.array([" {} {} ".format(*split_url(u)) for u in blocked + allowed])
    label = np.repeat([1.0, 0.0], [len(blocked), len(allowed)])
    held = np.zeros((len(urls), SLOTS), np.float32)
    done = 0
    for slots, rows, count in _grams(urls):
        np.add.at(held, (rows + done, slots), 1)
        done += count
    held /= np.sqrt(np.maximum(1, held.sum(axis=1, keepdims=True)))
    alike = (held @ held.T).astype(float) + 1  # the constant is the bias, which is penalised like any weight
    size = penalty * len(label)
    part = np.zeros(len(label))
    for _ in range(50):
        value = alike @ part
        p = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
        spread = 1 / np.maximum(p * (1 - p), 1e-9)
        last, part = part, np.linalg.solve(alike + size * np.diag(spread), value + (label - p) * spread)
        if np.abs(part - last).max() < 1e-9:
            break
    shift = np.log(prior / (1 - prior)) - np.log(len(blocked) / len(allowed))
    return UrlModel(part @ held, float(part.sum() + shift))


def judge(pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url",
          threshold: float = 0.5) -> DataFrame:
    """(id, host, path, rule, score, verdict) of every row.

    The longest fitting rule decides; where none fits, `block` means that the model scores the URL at
    `threshold` or more. `score` is null where a rule decides. A null URL, or one without `://`, has an empty
    host and path, fits no rule and is judged like any other. Repeated rows are each judged.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    rows = rows.select("id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("said"),
                       F.when(F.col("found").isNull(), F.concat(F.lit(" "), "host", F.lit(" "), "path", F.lit(" "))).alias("url"))
    kept = ["id", "host", "path", "rule", "said"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = batch.column("url")
            open_ = urls.is_valid()
            scores = np.full(batch.num_rows, np.nan)
            scores[open_.to_numpy(zero_copy_only=False)] = model.probability(urls.filter(open_))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, from_pandas=True)],
                                             [*kept, "score"])

    learned = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, host string, path string, rule string, said string, score double").select(
        "id", "host", "path", "rule", "score", F.coalesce("said", learned).alias("verdict"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, judged by its URL alone."""
    model = train(url_examples.BLOCKED, url_examples.ALLOWED)
    found = judge(spark.read.parquet(f"{folder}/pages.parquet"), model)
    return found.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")
