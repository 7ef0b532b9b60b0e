"""Small input tables that cover edge cases and malformed rows. All data is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from itertools import combinations, pairwise, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wedgework.sources.tables import SCHEMAS

MIN_ID, MAX_ID = -(2**63), 2**63 - 1
HUBS = (7, MIN_ID, MAX_ID)
START = datetime(2024, 1, 28, tzinfo=timezone.utc)
FEED_START = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Deliberately malformed edge lines, mapped to their rejection reasons.
MALFORMED_LINES = {
    "": "blank",
    " \t ": "blank",
    "# from\tto": "comment",
    "#1\t2": "comment",
    "1 2": "missing_field",
    "1\t": "missing_field",
    "\t2": "missing_field",
    "1\t\t2": "missing_field",
    "\N{NO-BREAK SPACE}": "missing_field",
    "1\t 2": "not_integer",
    " 1\t2": "not_integer",
    "1\t7.0": "not_integer",
    "1\t+": "not_integer",
    '"1"\t2': "not_integer",
    "1\t2\N{LINE SEPARATOR}": "not_integer",
    "1\t\N{ARABIC-INDIC DIGIT TWO}": "not_integer",
    "\N{ZERO WIDTH NO-BREAK SPACE}1\t2": "not_integer",
    f"{MAX_ID + 1}\tx": "not_integer",
    f"1\t{MAX_ID + 1}": "out_of_range",
    f"{MIN_ID - 1}\t1\textra": "out_of_range",
}
# Deliberately malformed ID lists.
MALFORMED_LISTS = [
    ";1;2",
    "1;;2",
    "1,2",
    "1; 2",
    "1;x",
    "1;2\n",
    "1.0",
    "-",
    f"1;{MAX_ID + 1}",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to `folder` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all tables, each skewed by a hot key or a large group of duplicates."""
    rng = random.Random(seed)
    edges = generate_edge_case_links(rng)
    nodes = sorted({node for edge in edges for node in edge})
    return {
        "graph_edges": _generate_edge_rows(rng, edges),
        "graph_nodes": _generate_node_rows(rng, nodes),
        "edge_events": _generate_events(rng, edges, nodes),
        "candidate_pairs": _generate_candidates(rng, edges, nodes),
        "group_members": _generate_memberships(rng, nodes),
        "edge_lines": _generate_edge_lines(rng, edges),
        "neighbor_lists": _generate_neighbor_lists(rng, edges, nodes),
        "pair_records": _generate_pair_records(rng, nodes),
        "lineitem": _generate_orders(rng),
    }


def generate_edge_case_links(rng: random.Random) -> list[tuple[int, int]]:
    """Generate edges for linked hubs, random clusters, cliques, stars, a path and isolated components."""
    regular_nodes = list(range(-20, 7)) + list(range(8, 45))
    edges = list(combinations(HUBS, 2))
    for hub, n_neighbors in zip(HUBS, (60, 45, 40)):
        edges += [(hub, node) for node in rng.sample(regular_nodes, n_neighbors)]
    for _ in range(9):
        cluster = rng.sample(regular_nodes, 6)
        edges += [pair for pair in combinations(cluster, 2) if rng.random() < 0.7]
    edges += combinations([7, *range(100, 108)], 2)
    edges += combinations(range(105, 111), 2)
    edges += combinations(range(2**32, 2**32 + 5), 2)
    edges += [(150, 110), (150, 2**32), (151, 2**32), (151, 2**32 + 1)]
    edges += product(range(200, 205), [*HUBS, 0, 1])
    edges += pairwise([44, *range(300, 308)])
    edges += [
        *pairwise([400, 401, 402, 400]),
        *pairwise([410, 411, 412, 413, 410]),
        (420, 421),
    ]
    return edges


def _generate_edge_rows(
    rng: random.Random, edges: list[tuple[int, int]]
) -> list[tuple]:
    def generate_row(src: int | None, dst: int | None) -> tuple:
        if rng.random() < 0.4:
            src, dst = dst, src
        seen_at = (
            START + timedelta(hours=6 * rng.randrange(60))
            if rng.random() < 0.95
            else None
        )
        return (
            src,
            dst,
            seen_at,
            rng.choice([None, -1, 0, 1, 2, 3, 5, 8, 40, 2**31 - 1]),
        )

    duplicates = rng.choices(edges, k=250) + [HUBS[:2]] * 150
    rows = [
        generate_row(*edge)
        for edge in [*edges, *duplicates, (5, 5), (999, 999), (5, None)]
    ]
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    rows += [(None, None, None, None), (400, 401, before_epoch, 1), *[rows[0]] * 200]
    rng.shuffle(rows)
    return rows


def _generate_node_rows(rng: random.Random, nodes: list[int]) -> list[tuple]:
    districts = [
        "north",
        "north",
        "north",
        "North",
        "north ",
        "",
        None,
        "caf\xe9",
        "cafe\u0301",
    ]
    sampled_nodes = [
        node for node in nodes if node not in (7, 100, 303) and rng.random() < 0.9
    ]
    rows = [
        (node, rng.choice(districts), rng.choice([None, False, True]))
        for node in sampled_nodes
    ]
    return [
        *rows,
        (7, "north", True),
        (100, "", True),
        (303, None, True),
        (998, "south", True),
    ]


def _generate_events(
    rng: random.Random, edges: list[tuple[int, int]], nodes: list[int]
) -> list[tuple]:
    hot_nodes = rng.sample(nodes, 9)
    pairs = [
        *rng.choices(edges, k=120),
        *((7, rng.choice(nodes)) for _ in range(120)),
        *(tuple(rng.sample([*hot_nodes, *HUBS], 2)) for _ in range(200)),
        *[(3, 3), (3, None), (None, None)],
    ]
    rng.shuffle(pairs)
    rows = []
    for index, (src, dst) in enumerate(pairs):
        op = rng.choices(["add", "remove", "ADD", "add ", None], [30, 10, 1, 1, 1])[0]
        event_time = FEED_START + timedelta(hours=6 * rng.randrange(10))
        delay = timedelta(
            seconds=rng.choices([0, 30, -5, 86400, 86401], [9, 9, 1, 1, 2])[0]
        )
        rows.append(
            (
                3 * index,
                op,
                src,
                dst,
                event_time if index % 50 else None,
                event_time + delay,
            )
        )
    return rows + rng.choices(rows, k=30) + [rows[1]] * 100


def _generate_candidates(
    rng: random.Random, edges: list[tuple], nodes: list[int]
) -> list[tuple]:
    pairs = [
        *(rng.sample(nodes, 2) for _ in range(40)),
        *((7, node) for node in rng.sample(nodes, 40)),
        *((node, 200) for node in rng.sample(nodes, 40)),
        *rng.sample(edges, 20),
        *[HUBS[:2], HUBS[1::-1]] * 30,
        *[(5, 5), (None, 5), (5, None), (None, None), (5, 997), (996, 997)],
    ]
    return [
        (key, *pair, rng.choice([None, True, False]))
        for key, pair in enumerate(pairs, -9)
    ]


def _generate_memberships(rng: random.Random, nodes: list[int]) -> list[tuple]:
    rows = [(12, node) for node in rng.sample(nodes, 80)]
    rows += [(7, node) for node in [*HUBS, *range(-10, 25)]]
    for group in range(20, 50):
        rows += [
            (group, node)
            for node in [*HUBS[: group % 3], *rng.sample(range(95, 111), 4)]
        ]
    return [*rows, *rng.choices(rows, k=20), (12, None), (60, None), (61, 995)]


def _generate_edge_lines(
    rng: random.Random, edges: list[tuple[int, int]]
) -> list[tuple]:
    templates = [
        "{0}\t{1}",
        "{1}\t{0}",
        "{0:+04d}\t{1:+d}",
        '{0}\t{1}\t"stray',
        "{0}\t{1}\t\t",
    ]
    lines = [rng.choice(templates).format(*edge) for edge in edges]
    rng.shuffle(lines)
    files = {
        "broken.txt": [*lines[:60], *MALFORMED_LINES, "", *lines[60:80]],
        "large.txt": [
            *lines[70:300],
            "5\t05",
            f"1\t2\t{'x' * 30_000}",
            *["7\t8"] * 200,
        ],
        "Large.txt": lines[280:],
        "only a header.txt": ["# nothing here"],
    }
    return [
        (name, *line)
        for name, text in files.items()
        for line in enumerate(text, start=1)
    ]


def _generate_neighbor_lists(
    rng: random.Random, edges: list[tuple[int, int]], nodes: list[int]
) -> list[tuple]:
    rows = [
        (None, "1;2"),
        ("x", "1;2"),
        (" 1", "2;3"),
        ("900", None),
        ("901", ""),
        ("902", ";;"),
    ]
    rows += [("1", text) for text in MALFORMED_LISTS] + [("003", "+2;02;3;900;")] * 2
    for node in nodes[:-1]:
        neighbors = [
            x + y - node for x, y in edges if node in (x, y) and rng.random() < 0.9
        ]
        for start in range(0, len(neighbors), 25):
            rows.append((str(node), ";".join(map(str, neighbors[start : start + 25]))))
    return [*rows, ("903", ";".join(map(str, range(300))))]


def _generate_pair_records(rng: random.Random, nodes: list[int]) -> list[tuple]:
    rows = [
        (key, "1;2", "$")
        for key in (None, "", "8", "8;9;10", "8;x", "9;8", "8;8", "08;+9;")
    ]
    rows += [
        ("8;9", text, None) for text in (None, "", "1;1", "8;1;", *MALFORMED_LISTS)
    ]
    for _ in range(60):
        a, b, *owners = rng.sample(nodes[-12:], rng.randint(3, 5))
        rows.append(
            (f"{a};{b}", ";".join(map(str, [7, *owners])), rng.choice(["$", "$$", ""]))
        )
    return rows + [rows[-1]] * 40


def _generate_orders(rng: random.Random) -> list[tuple]:
    rows = [(order, rng.randrange(40)) for order in range(60) for _ in range(order % 5)]
    bulk_order_rows = [(-1, part) for part in range(18)] + [
        (-2, part) for part in range(12, 30)
    ]
    return [*rows, *bulk_order_rows * 15, (1, None), (99, None)]
