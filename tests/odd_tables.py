"""Small versions of the standard tables, populated with edge cases. All data is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from footfall.schemas import FEATURE_TYPES
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    MONDAY_MS,
    event,
    event_table,
    make_arrow_table,
    vector_table,
)

EVENT_NAMES = (
    ["view"] * 8
    + ["addtocart"] * 3
    + ["transaction", "View", "view ", "", "ｖiew", None]
)
NODE_SCHEMA = {
    "node_id": pa.int64(),
    "model": pa.string(),
    "tree_id": pa.int64(),
    "left_id": pa.int64(),
    "right_id": pa.int64(),
    "component": pa.int32(),
    "threshold": pa.float64(),
    "cover": pa.int64(),
    "impurity": pa.float64(),
    "leaf_value": pa.float64(),
}


def write_edge_case_tables(output_dir):
    rng = np.random.default_rng(7)
    events = edge_case_events(rng)
    tables = {
        "shop_events": event_table(events),
        "event_batches": edge_case_event_batches(rng, events),
        "event_csv_lines": edge_case_csv_lines(),
        "visitor_profiles": edge_case_profiles(rng),
        "visitor_vectors": edge_case_vectors(rng),
        "model_scores": edge_case_scores(rng),
        "start_centres": edge_case_centres(rng),
        "tree_nodes": edge_case_trees(rng),
    }
    for name, table in tables.items():
        pq.write_table(
            table.take(rng.permutation(len(table))), output_dir / f"{name}.parquet"
        )


def random_events(rng, count):
    def maybe_null(value, keep_prob=0.95):
        return int(value) if rng.random() < keep_prob else None

    return [
        event(
            maybe_null(MONDAY_MS + rng.integers(400) * 30 * MINUTE + rng.integers(2)),
            maybe_null(rng.integers(1, 30)),
            EVENT_NAMES[rng.integers(len(EVENT_NAMES))],
            maybe_null(rng.integers(12)),
            maybe_null(rng.integers(3), 0.2),
            [None, None, "", 'a,"b"'][rng.integers(4)],
        )
        for _ in range(count)
    ]


def edge_case_events(rng):
    base_events = random_events(rng, 900)
    return [
        *base_events,
        *base_events[:60],
        *[event(None, None, None, None)] * 3,
        # Visitor 100 is at the bot threshold after deduplication; 101 is just over it and has the log's last event.
        *[event(MONDAY_MS + offset_ms, 100) for offset_ms in range(200)] * 2,
        *[event(MONDAY_MS + offset_ms, 101) for offset_ms in range(201)],
        event(MONDAY_MS + 60 * DAY, 101, "transaction"),
        event(None, 101),
        # Over the threshold on two days with tied counts, using rows that differ only by referrer.
        *[
            event(MONDAY_MS + day * DAY, 102, referrer=str(n))
            for day in (3, 1)
            for n in range(230)
        ],
        # Not bots: a burst spanning midnight, many null timestamps, and many duplicates of one row.
        *[event(MONDAY_MS + DAY - 150 + n, 103) for n in range(300)],
        *[event(None, 104, item=n % 170, referrer=str(n)) for n in range(260)],
        *[event(MONDAY_MS, 105, "addtocart")] * 700,
        *[event(MONDAY_MS + 20 * DAY + n, None) for n in range(250)],
        *[
            event(timestamp_ms, -(2**63))
            for timestamp_ms in (-DAY - 1, -HOUR, -1, 0, 30 * MINUTE)
        ],
        event(MONDAY_MS, 2**63 - 1, "transaction", referrer="x" * 20_000),
    ]


def edge_case_event_batches(rng, events):
    batches = {
        1: [
            *random_events(rng, 80),
            *events[:40],
            event(MONDAY_MS + 90 * DAY, 100),
            event(MONDAY_MS, 101),
        ],
        2: events[100:120],
        # The late-arriving row makes visitor 100 a bot, which moves the log's end time earlier.
        5: [
            event(MONDAY_MS + HOUR, 100),
            event(MONDAY_MS + 30 * DAY, 900),
            *[event(None, 901)] * 2,
        ],
    }
    rows = [row for batch in batches.values() for row in batch]
    batch_ids = pa.array(
        [batch_id for batch_id, batch in batches.items() for _ in batch], pa.int32()
    )
    return event_table(rows).add_column(0, "batch_no", batch_ids)


def edge_case_csv_lines():
    files = {
        "plain.csv": [
            "timestamp,visitorid,event,itemid,transactionid,referrer",
            '1,2,view,3,4,"a,""b"",c"',
            '1,2,view,3,4,"a,""b"",c"',
            '"5","+6"," view ","-7","",""""',
            "1,2,view",
            "",
            " ",
            ",,,,,",
            "1,2,view,3,4,x,",
            "timestamp,visitorid,event,itemid,transactionid,referrer",
            "1,9223372036854775807,view,-9223372036854775808,000000000000000000000007,back\\slash",
            "1,9223372036854775808,view,3,,",
            "1, 2,view,3,,",
            "1,2.0,view,3,,",
            "1,２,view,3,,",
            "253402300799999,8,view,3,,#靴",
            "253402300800000,8,view,3,,",
            "-62135596800000,8,NULL,3,,",
            "-62135596800001,8,view,3,,",
            '9,9,view,9,,"' + 'long,""text"" ' * 3000 + '"',
        ],
        "_0 1%20=é.csv": [
            '"event",itemid,visitorid,timestamp',
            *(f"view,{n},77,{MONDAY_MS + n}" for n in range(201)),
            "view,3,2,1",
            "view,3,2,1,4",
        ],
        "007": ["referrer,timestamp,visitorid,event,itemid"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return make_arrow_table(
        {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()},
        rows,
    )


def edge_case_profiles(rng, size=150):
    purchased = (rng.random(size) < 0.3).astype(np.int32)
    values = {
        name: (
            rng.normal(size=size).round(1)
            if dtype == "double"
            else rng.poisson(2, size).astype(float)
        )
        for name, dtype in FEATURE_TYPES.items()
    }
    values["total_events"] = values["total_views"] + values["total_carts"]
    values["max_funnel_depth"] = 1.0 + 2 * purchased
    values["weekend_ratio"] = np.full(size, 0.1)
    values["avg_gap_min"] += 1e4
    values["v2c"] = -3 * values["cart_rate"]
    values["hour_std"][:5] = np.nan
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    features = {
        name: pa.array(values[name], mask=rng.random(size) < 0.01).cast(
            arrow_types[dtype]
        )
        for name, dtype in FEATURE_TYPES.items()
    }
    return pa.table(
        {"visitorid": np.arange(size) + 5, **features, "purchased": purchased}
    )


def edge_case_vectors(rng, size=150):
    vectors = rng.integers(-2, 3, (size, 8)).astype(float)
    vectors[: size // 3] = vectors[0]
    vectors[-1] = 500
    return vector_table(vectors, rng.random(size) < 0.3)


def edge_case_centres(rng):
    centres_by_k = {k: rng.integers(-1, 2, (k, 8)).astype(float) for k in (2, 3, 4)}
    centres_by_k[2][1] = centres_by_k[2][0]
    centres_by_k[3][2] = 400
    centres_by_k[4][1] = -900
    rows = [
        (k, cluster_no, centre.tolist())
        for k in centres_by_k
        for cluster_no, centre in enumerate(centres_by_k[k])
    ]
    schema = {
        "centre_id": pa.int64(),
        "k": pa.int32(),
        "cluster_no": pa.int32(),
        "centre": pa.list_(pa.float64()),
    }
    return make_arrow_table(
        schema, [(centre_id, *row) for centre_id, row in enumerate(rows)]
    )


def edge_case_scores(rng, size=120):
    labels = [
        None if rng.random() < 0.05 else int(rng.random() < 0.3) for _ in range(size)
    ]
    boundary_probs = [
        0.0,
        0.005,
        0.01,
        0.1,
        0.3,
        0.5,
        0.7,
        0.9,
        0.99,
        1.0,
        0.01 + 57 * 0.98 / 199,
        None,
    ]
    predictive_probs = [
        min(1.0, 0.55 * rng.random() + 0.4 * (label or 0)) for label in labels
    ]
    models = {
        "Sharp": dict(enumerate(predictive_probs)),
        "sharp": dict(enumerate(predictive_probs[:50])),
        "Tied, µ": {
            row_id: boundary_probs[rng.integers(len(boundary_probs))]
            for row_id in range(size)
        },
        "ｚ constant": dict.fromkeys(range(size), 0.5),
        "𝒜 negatives": {
            row_id: rng.random() for row_id in range(size) if labels[row_id] == 0
        },
        "positives": {row_id: 0.9 for row_id in range(size) if labels[row_id] == 1},
        "failed": dict.fromkeys(range(5)),
    }
    rows = [
        (name, row_id, labels[row_id], prob)
        for name, scores in models.items()
        for row_id, prob in scores.items()
    ]
    schema = {
        "model": pa.string(),
        "row_id": pa.int64(),
        "label": pa.int32(),
        "prob": pa.float64(),
    }
    return make_arrow_table(schema, rows + rows[::7])


def edge_case_trees(rng):
    """Build trees covering single leaves, redundant and contradictory splits, threshold ties and an unused component."""
    nodes = []
    node_ids = iter(rng.permutation(1000).tolist())

    def build_subtree(model, tree_id, depth, cover):
        node_id = next(node_ids)
        impurity = 0.1 * depth + 0.05 * rng.random()
        if depth == 0 or cover < 2:
            leaf_value = rng.random() if model == "forest" else rng.normal()
            nodes.append(
                (
                    node_id,
                    model,
                    tree_id,
                    None,
                    None,
                    None,
                    None,
                    cover,
                    impurity,
                    leaf_value,
                )
            )
        else:
            left_cover = int(rng.integers(1, cover))
            children = [
                build_subtree(model, tree_id, depth - 1, child_cover)
                for child_cover in (left_cover, cover - left_cover)
            ]
            split = int(rng.integers(1, 8)), float(rng.integers(-1, 2))
            nodes.append(
                (node_id, model, tree_id, *children, *split, cover, impurity, None)
            )
        return node_id

    for tree_id, depth in enumerate([0, 0, 1, 2, 4, 3, 5, 6]):
        build_subtree(["forest", "boosted"][tree_id % 2], tree_id, depth, 1000)
    return make_arrow_table(NODE_SCHEMA, nodes)
