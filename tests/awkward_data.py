"""Small tables of edge-case data that satisfy only the key and not-null constraints.

All names, numbers and malformed lines are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta

from tests.support import write_rows

NAN, INF = float("nan"), float("inf")

TEXTS = [
    None,
    "",
    " ",
    "NA",
    "None",
    "Ada",
    " ada ",
    "ADA",
    "Émile",
    "Émile",
    "éMILE",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends",
    "#hash",
    "𝒜𝒹𝒶",
    "x" * 101,
]
REGIONS = [
    "South",
    "South",
    "South",
    "East",
    "West",
    "North",
    "south",
    "West ",
    "",
    "NA",
    "Öst",
    None,
]
SPECIALTIES = [
    "Cardiology",
    "Cardiology",
    "Neurology",
    "Oncology",
    "cardiology",
    "",
    None,
]
TYPES = [
    "Cardiology",
    "Cardiology",
    "Neurology",
    "Hematology-Oncology",
    "Cardiology ",
    "Oncology",
    "Dentist",
    "",
    None,
]
STATES = ["CA", "CA", "NY", "TX", "OH", "MD", "ca", " NY", "", None]
HEADER = [
    "Prscrbr_NPI",
    "Prscrbr_Last_Org_Name",
    "Prscrbr_First_Name",
    "Prscrbr_State_Abrvtn",
    "Prscrbr_Type",
    "Tot_Clms",
    "Tot_30day_Fills",
]
CENTRES = [(0, 0), (30_000, 40_000), (30_001, -40_000), (0, 0), (80_000, 40_000)]
CENTRES += [(None, 5), (0, 2**31 - 1), (0, -(2**31))]
START = datetime(2025, 1, 1, tzinfo=UTC)


def _generate_ids(rng, count):
    """Generate distinct 64-bit IDs in random order, mixing dense, negative and very large values."""
    sparse_ids = {rng.randrange(-(2**62), 2**62) for _ in range(count)}
    return rng.sample([*range(-3, count), *sparse_ids], count)


def _count(rng):
    return rng.choice(
        [
            None,
            0,
            1,
            -8,
            11,
            11,
            11,
            11,
            16,
            320,
            320,
            5000,
            5001,
            rng.randrange(900),
            2**33,
            10**13,
        ]
    )


def _generate_working_row(rng, num_providers):
    hcp_id = rng.choice(
        [
            None,
            "HCP0000000000",
            "HCP0000000000",
            *[f"HCP{rng.randrange(num_providers):010d}"] * 4,
        ]
    )
    return {
        "hcp_id": (
            rng.choice(["", "NA", "hcp1", "HCP0000000001\n"])
            if rng.random() < 0.06
            else hcp_id
        ),
        "hcp_name": rng.choice(TEXTS),
        "region": rng.choice(REGIONS),
        "specialty": rng.choice(SPECIALTIES),
        "trx_count": _count(rng),
        "nrx_count": rng.choice([_count(rng), 180, 100, -5, 5]),
    }


def _generate_extract_row(rng, row_no, num_providers):
    def generate_amount():
        return rng.choice(
            [
                None,
                NAN,
                INF,
                -INF,
                0.0,
                -0.0,
                -3.7,
                1.0,
                2.0,
                11.0,
                11.0,
                12.9,
                25.0,
                75.0,
                1e12,
            ]
        )

    return {
        "row_no": row_no,
        "prscrbr_npi": rng.choice(
            [None, "", *[str(rng.randrange(num_providers * 6))] * 8]
        ),
        "prscrbr_last_org_name": rng.choice(TEXTS[:11]),
        "prscrbr_first_name": rng.choice(TEXTS),
        "prscrbr_state_abrvtn": rng.choice(STATES),
        "prscrbr_zip5": rng.choice(
            [None, "", "1234", " 10001", "10001", f"{10000 + rng.randrange(9)}"]
        ),
        "prscrbr_type": rng.choice(TYPES),
        "tot_clms": generate_amount(),
        "tot_30day_fills": generate_amount(),
        "tot_drug_cst": generate_amount(),
        "tot_benes": rng.choice([None, 0, -1, 11, 40, 40]),
        "bene_avg_age": rng.choice([None, NAN, 1e9, 66.0, 71.5]),
    }


def generate_raw_lines(rng, count):
    """Generate raw CSV lines keyed by file name, covering each kind of malformed input."""

    def generate_field(column):
        if column in ("Tot_Clms", "Tot_30day_Fills"):
            valid_values = [
                "11",
                "11",
                "12.0",
                "1.200000e+01",
                "+75",
                "-3",
                ".5",
                "25.",
                "1E3",
                "",
                "NA",
                "NaN",
            ]
            return rng.choice(
                valid_values * 4
                + ["*", "<11", "1,204", " 7", "7d", "0x1F", "Infinity", "1e", ".", "١٢"]
            )
        choices = {"Prscrbr_Type": TYPES, "Prscrbr_State_Abrvtn": STATES}.get(
            column, TEXTS
        )
        return (rng.choice(choices) or "").replace("\n", " ").replace("\r", " ")

    def format_line(fields, always_quote):
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if always_quote or "," in text or '"' in text
                else text
            )
            for text in fields
        )

    def generate_file(header, num_records, always_quote=False):
        header_line = format_line(header, always_quote)
        records = [
            format_line([generate_field(name) for name in header], always_quote)
            for _ in range(num_records)
        ]
        bad_lines = ["", header_line, "short"]
        bad_lines += [
            text + suffix
            for text in records[:2]
            for suffix in ("", ",extra", ',"open', ',"a""')
        ]
        return [
            header_line,
            *rng.sample(records + bad_lines, len(records) + len(bad_lines)),
        ]

    return {
        "plain.csv": generate_file(HEADER, count),
        "quoted.csv": generate_file(
            ["Extra, quoted", *reversed(HEADER)], count // 2, always_quote=True
        ),
        "lacks two.csv": generate_file(
            [name.lower() if name == "Tot_Clms" else name for name in HEADER[1:]], 3
        ),
        "header_only.csv": [",".join(HEADER)],
        "blank_header.csv": ["", ",".join(HEADER)],
    }


def changes(rng, count, num_providers):
    """Generate a correction feed with timestamp ties, late arrivals, duplicates and one hot provider key."""
    feed = []
    for change_id in _generate_ids(rng, count):
        hours = rng.choice([0, 0, 23, 24, 25, 60, -500_000])
        changed_at = START + timedelta(hours=hours, microseconds=rng.randrange(-1, 2))
        delay = timedelta(
            hours=rng.choice([0, 24, 24, 900]), microseconds=rng.randrange(2)
        )
        kind = rng.choice(["upsert", "upsert", "delete", "DELETE"])
        feed.append(
            {
                "change_id": change_id,
                "change_kind": kind,
                "changed_at": changed_at,
                "received_at": changed_at + delay,
            }
            | _generate_working_row(rng, num_providers)
        )
    feed += feed[: count // 5] + feed[:1] * (count // 2)
    return rng.sample(feed, len(feed))


def generate_tables(seed=1, size=122):
    rng = random.Random(seed)
    num_providers = size // 4 + 1
    lines = [
        (name, text)
        for name, texts in generate_raw_lines(rng, size).items()
        for text in texts
    ]
    quotas = [
        [4, 2, 1],
        [2],
        [5, 0, 0],
        list(range(10, 0, -1)),
        [3, 1],
        [],
        None,
        [4, None],
        [1, -1],
        [1] * 40,
    ]
    return {
        "prescribers": [
            {"row_no": row_no} | _generate_working_row(rng, num_providers)
            for row_no in _generate_ids(rng, size)
        ],
        "provider_extract": [
            _generate_extract_row(rng, row_no, num_providers)
            for row_no in _generate_ids(rng, 2 * size)
        ],
        "extract_lines": [
            {"line_id": line_id, "file_name": name, "line_text": text}
            for line_id, (name, text) in reversed(
                list(zip(sorted(_generate_ids(rng, len(lines))), lines))
            )
        ],
        "prescriber_snapshots": [
            {
                "row_no": row_no,
                "snapshot_year": rng.choice([2017, 2018, 2020, 2021, 2022]),
                "delivered_at": START,
            }
            | _generate_working_row(rng, num_providers)
            | (
                rng.choice(
                    [
                        {},
                        {
                            "hcp_name": None,
                            "region": None,
                            "specialty": "",
                            "trx_count": 11,
                            "nrx_count": 5,
                        },
                    ]
                )
            )
            for row_no in _generate_ids(rng, 3 * size)
        ],
        "prescriber_changes": changes(rng, size // 2 + 1, 2 * num_providers),
        "field_reps": [
            {
                "rep_id": rep_id,
                "region": rng.choice([*REGIONS, "Central"]),
                "monthly_capacity": capacity,
            }
            for rep_id in _generate_ids(rng, size // 5 + 1)
            for capacity in [rng.choice([None, -4, 0, 1, 3, 3, 5, 6, 7, 7])]
        ],
        "nrx_audits": [
            {
                "audit_id": audit_id,
                "prscrbr_npi": str(rng.randrange(num_providers * 6)),
                "new_claims": _count(rng),
            }
            for audit_id in _generate_ids(rng, 2 * size)
        ],
        "state_regions": [
            {"state_code": state, "region": region}
            for state, region in [("CA", "West"), ("NY", "East"), ("TX", "South")]
        ],
        "zip_centroids": [
            {"zip5": str(10000 + index), "east_m": east, "north_m": north}
            for index, (east, north) in enumerate(CENTRES)
        ],
        "visit_plans": [
            {
                "plan_id": 100 * quota_index + capacity_index,
                "visit_quotas": visits,
                "rep_capacity": capacity,
            }
            for quota_index, visits in enumerate(quotas)
            for capacity_index, capacity in enumerate([40, 8, 0, None, -1])
        ],
    }


def write_tables(output_dir, rows_by_table):
    for name, rows in rows_by_table.items():
        write_rows(f"{output_dir}/{name}.parquet", name, rows)
    return str(output_dir)
