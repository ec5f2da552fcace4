"""Brute-force reference implementations of the algorithms, in plain Python."""

import io
import itertools
import json
import math
import re
import zipfile
import zlib
from collections import Counter

import numpy as np

from spokehouse.schemas import LINEAGE_COLUMNS, TRIP_FIELDS


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def edit_distance_pairs(
    queries: set[str], candidates: set[str]
) -> set[tuple[str, str, int]]:
    pairs = (
        pair
        for pair in itertools.product(queries, candidates)
        if abs(len(pair[0]) - len(pair[1])) <= 2
    )
    return {
        (*pair, distance) for pair in pairs if (distance := edit_distance(*pair)) <= 2
    }


def great_circle_distance_m(*degrees: float) -> float:
    """Compute the great-circle distance in meters between two points from their chord length."""
    lat1, lon1, lat2, lon2 = map(math.radians, degrees)
    unit_vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in ((lat1, lon1), (lat2, lon2))
    ]
    return 2 * 6_371_000 * math.asin(min(1, math.dist(*unit_vectors) / 2))


def pagerank(
    nodes: list[str], weights: dict[tuple[str, str], int], damping: float = 0.85
) -> dict[str, float]:
    """Compute exact PageRank scores by solving the linear system."""
    n = len(nodes)
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = adjacency / adjacency.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(n) - damping * transition.T, np.full(n, (1 - damping) / n)
            ),
        )
    )


def shortest_paths(
    sources: list[str], weights: dict[tuple[str, str], int]
) -> dict[str, tuple[int, str]]:
    best = {source: (0, source) for source in sources}
    previous = None
    while best != previous:
        previous = dict(best)
        for (src, dst), weight in weights.items():
            if src in best:
                candidate = (best[src][0] + weight, best[src][1])
                best[dst] = min(candidate, best.get(dst, candidate))
    return best


def modularity(communities: dict, weights: dict[tuple[str, str], int]) -> float:
    total_weight = sum(weights.values())
    strength = Counter()
    internal_weight = 0
    for (src, dst), weight in weights.items():
        strength[communities[src]] += weight
        strength[communities[dst]] += weight
        internal_weight += weight * (communities[src] == communities[dst])
    return internal_weight / total_weight - sum(
        (value / (2 * total_weight)) ** 2 for value in strength.values()
    )


def pairwise_auc(positives: list[float], negatives: list[float]) -> float:
    """Compute AUC as the fraction of pairs in which the positive outscores the negative, counting ties as half."""
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)


def parse_csv_records(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV text character by character. Return the records and whether there is an unclosed quote."""
    records, fields, state, pos = [], [], "start", 0
    while pos < len(text):
        token = (
            "\r\n" if state != "quoted" and text.startswith("\r\n", pos) else text[pos]
        )
        pos += len(token)
        if state != "quoted" and token in ("\n", "\r\n"):
            records, fields, state = [*records, fields], [], "start"
            continue
        fields = fields or [""]
        if token == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif token == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        else:
            fields[-1] += token
            state = "quoted" if state == "quoted" else "plain"
    return [record for record in (*records, fields) if record], state == "quoted"


def read_archive(archive: dict) -> tuple[str, list[dict]]:
    """Return an archive's validation status and its raw trips, which are empty if it is invalid."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
        names = list(
            filter(
                re.compile(r"(?!__MACOSX/)(.*/)?(?!\._)[^/]*(?i:\.csv)").fullmatch,
                zip_file.namelist(),
            )
        )
        if len(names) != 1:
            return "several_csv" if names else "no_csv", []
        records, has_unclosed_quote = parse_csv_records(
            zip_file.read(names[0]).decode("utf-8-sig")
        )
    except UnicodeDecodeError:
        return "not_utf8", []
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return "corrupt", []
    header, *records = records or [[]]
    if set(TRIP_FIELDS) - set(header):
        return "missing_columns", []
    if has_unclosed_quote or any(len(record) != len(header) for record in records):
        return "ragged", []
    lineage = {column: archive[column] for column in LINEAGE_COLUMNS}
    return "ok", [
        {name: record[header.index(name)] or None for name in TRIP_FIELDS} | lineage
        for record in records
    ]


def archive_records(archive: dict) -> list[dict]:
    return read_archive(archive)[1]


def feed_stations(feed: dict) -> list[dict]:
    """Extract the raw station records from a valid feed."""
    payload = json.loads(feed["payload"])
    lineage = {
        "source_snapshot": feed["source_snapshot"],
        "snapshot_last_updated": payload.get("last_updated"),
    }
    return [
        {"station_json": json.dumps(station), **lineage}
        for station in payload["data"]["stations"]
    ]
