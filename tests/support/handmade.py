"""A small test site of edge-case files and rows. All data, including the corrupted text, is synthetic."""

import io
import random
import warnings
import zipfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = [",1,2,,3,,4", ",温度,電位,,電位,,状態", ",℃,mV,-,MV,-,"]
ITEMS = [
    "1<|>温度<|>℃",
    "2<|>電位<|>mV",
    "<|><|>-",
    "3<|>電位<|>MV",
    "<|><|>-_1",
    "4<|>状態<|>",
]
METER = "9000<|>受電電力<|>kW"
EDGE_CASE_ITEMS = [
    "",
    "column_9",
    "a<|>b",
    "1<|>温度<|>K",
    "1<|>x,y<|>u<|>v",
    "7<|>x,y<|>\n",
    "7<|>\U0001f321<|>",
    "7<|>ｶ<|>",
]
EDGE_CASE_VALUES = [
    *(
        None,
        None,
        "",
        "1.50",
        "1.5",
        "007",
        "+3.50",
        "1.2E-03",
        "-9999",
        "1e100",
        "9" * 41,
        "5.",
        ".5",
        "12\n",
    ),
    *(
        "NaN",
        "inf",
        " 12.5",
        "1,204.5",
        "１２．５",
        "ON",
        "TRUE",
        'valve "B", lid\r\nopen',
        "note " * 800,
    ),
]
INVALID_TIMES = [
    *(
        "2025/02/30 00:00:00",
        "2025/01/01 24:00:00",
        "2025/01/01 00:00:60",
        "0000/01/01 00:00:00",
        "25/01/01 00:00:00",
    ),
    *(
        "2025-01-01 00:00:00",
        "2025/01/01 00:00",
        "2025/01/01 00:00:00.5",
        " 2025/01/01 00:00:00",
        "２０２５/01/01 0:0:0",
    ),
]
LOAD_TIMESTAMPS = [
    "2024-12-01T00:00:00",
    "2025-03-15T00:00:00",
    "2025-03-09T02:30:00.500000",
    "2025-07-01T00:00:00.000000",
]
LATER_LOAD_TIMESTAMP = "2025-07-01T08:00:00"

# The first timestamp falls in a daylight saving time gap in the test session's time zone.
EDGE_CASE_TIMES = [
    *(
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 3, 30),
        datetime(2024, 12, 15),
        datetime(2025, 2, 10),
        None,
    ),
    *(datetime(2023, 7, 15), datetime(2023, 7, 14, 23, 59, 59)),
    *(datetime(1969, 12, 31, 23, 59, 30), datetime(2038, 2, 1)),
]


def make_export(*body, header=HEADER, encoding="utf8", line_end="\n"):
    return "".join(line + line_end for line in (*header, *body)).encode(encoding)


def make_archive(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (path, bytes) members. Duplicate paths are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_archive_with_corrupt_member(*valid_members):
    """Build a ZIP archive with a valid directory whose last member, which no load selects, fails its checksum."""
    valid_archive = make_archive(
        *valid_members, ("other.csv", b"intact"), compression=zipfile.ZIP_STORED
    )
    return valid_archive.replace(b"intact", b"broken")


def write_folder(folder, files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, data in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)
    return str(folder)


def _make_body(marker):
    return [
        f"2025/03/09 02:30:00,{marker}.5,1.50,,007,,ON,",
        f"2025/3/9 2:30:0,{marker},2,,8,,OFF,",
        "",
        f'"2024/12/31 23:59:{marker % 60}","",-3,,"a,""b""",,true,',
        f",{marker},no time",
        f"2038/02/01 00:00:00,{marker},a\rb,,,,,",
    ]


FAULTY_BODY = [
    "2025/04/01 00:00:00,1,2,,3,,4,",
    '2025/04/01 00:00:01,"cut off,2',
    "2025/04/01 00:00:02,1,2,,3,,4,,",
    'soon,1,2,,3,,4,,,"',
    *(f"{time},1,2" for time in INVALID_TIMES),
    " ",
    *HEADER,
    '2025/04/01 00:00:03,5" pipe,6" pipe,,3,,4,',
]


def _make_inbox():
    return {
        "b_USER.csv": make_export(*_make_body(1), encoding="utf-8-sig"),
        "a_USER 100%+(2).csv": make_export(*_make_body(2), line_end="\r\n"),
        "_first:[1]*_USER.csv": make_export(
            *_make_body(3), header=[f"　 {line}\t\xa0" for line in HEADER]
        ),
        ".hidden_USER.csv": make_export(
            "0001/01/01 00:00:00,1,2", "9999/12/31 23:59:59,3,4"
        )[:-1],
        "sjis_USER.csv": make_export(
            *_make_body(4), "2025/05/01 00:00:00,〜,\\~", encoding="shift-jis"
        ),
        "cp932_USER_Cond.csv": make_export(
            *_make_body(5), "2025/05/01 00:00:01,～,①", encoding="cp932"
        ),
        "undecodable_USER.csv": make_export(*_make_body(6)) + b"\x81\x20",
        "mixed_USER.csv": b"\xef\xbb\xbf"
        + make_export(*_make_body(7), encoding="shift-jis"),
        "empty_USER.csv": b"",
        "mark_only_USER.csv": b"\xef\xbb\xbf",
        "blank_USER.csv": b"\n",
        "two_lines_USER.csv": make_export(header=HEADER[:2]),
        "header_only_USER.csv": make_export(),
        "one_column_USER.csv": make_export("2025/06/01 00:00:00"),
        "two_columns_USER.csv": make_export("2031/06/01 00:00:00,1"),
        "no_comma_USER.csv": make_export(
            "", "2025/06/01 00:00:01,1,2.5,,3,,4", "2025/06/01 00:00:02,1,2"
        ),
        "numbers_USER.csv": make_export(
            "2025/06/02 00:00:00,1,2.5,", f"2025/06/02 00:00:01,-{'9' * 18},+2,"
        ),
        "flags_USER.csv": make_export("2025/06/03 00:00:00,TRUE,false,"),
        "short_header_USER.csv": make_export(
            "2025/06/04 00:00:00,1,2,3,4,5", header=[",1,2,3", ",a,b", ",u,v,w,x"]
        ),
        "no_header_USER.csv": make_export(
            "2025/06/05 00:00:00,1,2,3", header=["", "", ""]
        ),
        "clash_USER.csv": make_export(
            "2025/06/06 00:00:00,1,2,3,4,5,",
            header=['t,,,,,"x,y"', "t,,,,,", "t,-,-_1,-,-,"],
        ),
        "c_Cond.csv": make_export(*_make_body(8)),
        "lower_user.csv": make_export(*FAULTY_BODY),
        "upper_USER.CSV": make_export(*_make_body(9)),
        "USER/plain.csv": make_export(
            *_make_body(1), line_end="\r\n", encoding="shift-jis"
        ),
        "old/2025/faulty_USER.csv": make_export(*FAULTY_BODY),
        "old/card.zip": make_archive(("deep_USER.csv", make_export(*_make_body(10)))),
        "old/junk.zip": b"not an archive",
        "old/nothing.zip": b"",
        "old/checksum.zip": make_archive_with_corrupt_member(
            ("lost_USER.csv", make_export(*_make_body(11)))
        ),
        "empty.zip": make_archive(),
        "USER.ZIP": make_archive(("x_USER.csv", make_export(*_make_body(12)))),
        "USER_card.zip": make_archive(
            ("USER/", b""),
            ("USER/a.csv", make_export(*_make_body(13))),
            ("計測/記録_USER.csv", make_export(*_make_body(14), encoding="cp932")),
            ("twice_USER.csv", make_export(*_make_body(15))),
            (
                "twice_USER.csv",
                make_export("2025/06/07 00:00:00,1,2,", header=[",8,9", ",p,q", ",,"]),
            ),
            ("._junk_USER.csv", b"\x00\x05\x81\x20"),
            ("empty_USER.csv", b""),
            ("d_Cond.csv", make_export(*_make_body(16))),
            ("e_USER.CSV", make_export(*_make_body(17))),
            (
                "inner_USER.zip",
                make_archive(("f_USER.csv", make_export(*_make_body(18)))),
            ),
        ),
        "0_card.zip": make_archive(
            ("twice_USER.csv", make_export(*_make_body(73))),
            compression=zipfile.ZIP_BZIP2,
        ),
    }


def _make_deliveries():
    return {
        "top_USER.csv": make_export(*_make_body(20)),
        "east/a_USER.csv": make_export(*_make_body(21)),
        "east/b_USER.csv": make_export(*_make_body(22)),
        "east/undecodable_USER.csv": b"\x81\x20",
        "east-2/card.zip": make_archive(
            ("a_USER.csv", make_export("2025/03/09 02:30:00,,9,"))
        ),
        "east-2/faulty_Cond.csv": make_export(
            *FAULTY_BODY, encoding="cp932", line_end="\r\n"
        ),
        "north/a_USER.csv": make_export(*_make_body(23)),
        "north/card.zip": make_archive(
            ("note.txt", b"x"), ("faulty_USER.csv", make_export(*FAULTY_BODY))
        ),
        "south/deep/a_USER.csv": make_export(*_make_body(24)),
        "south/deep/card.zip": make_archive_with_corrupt_member(
            ("lost_USER.csv", make_export(*_make_body(25)))
        ),
        "USER/other.csv": make_export(*_make_body(26)),
        "west/memo.txt": b"nothing to load",
        "yard/first_line_USER.csv": make_export(
            '2025/04/01 00:00:00,"cut, off', "2025/04/01 00:00:01,1,2"
        ),
    }


def _make_lines():
    day_second_pairs = [(1, 5), (1, 5), (1, 4), (2, 4), (3, 5), (3, 6)]
    clock_jump_lines = [
        f"2025/03/{day} 00:00:{second},{second}," for day, second in day_second_pairs
    ]
    bom_header = ["\ufeff" + HEADER[0], *HEADER[1:]]
    exports = {
        "long/a.csv": [
            *bom_header,
            *_make_body(30),
            *FAULTY_BODY,
            *clock_jump_lines,
            "2025/08/01 00:00:00,ends in\r",
        ],
        "a.csv": [*HEADER, None, *_make_body(31), *[None] * 2500, *clock_jump_lines],
        "no_names.txt": [HEADER[0], None, HEADER[2], *clock_jump_lines],
        "no_header.zip": [*[None] * 1500, *_make_body(32)],
        "header_only.csv": HEADER,
    }
    return [
        (path, n, text)
        for path, lines in exports.items()
        for n, text in enumerate(lines, 1)
        if text is not None
    ]


def _generate_series(rng):
    """Generate time series that cross day and year boundaries, with step changes, flatlines, spikes and gaps."""
    rows = []
    for start, step in [
        (datetime(2024, 12, 31, 22), 60),
        (datetime(2023, 7, 14, 23, 50, 1), 7),
        (EDGE_CASE_TIMES[0], 600),
    ]:
        level = 100.0
        for n in range(200):
            time = start + timedelta(seconds=n * step + (n > 150) * 601)
            level += rng.gauss(0, 1) + (n == 60) * 30
            values = {
                ITEMS[0]: f"{level:.2f}",
                ITEMS[1]: rng.choice(
                    [
                        None,
                        "ERR",
                        "-9999",
                        *[f"{5 - level / 3 + rng.random():.3f}"] * 30,
                    ]
                ),
                ITEMS[2]: None,
                ITEMS[3]: f"{1e6 + n * 0.1:.1f}",
                ITEMS[5]: "ON" if n // 25 % 2 else "OFF",
                "5<|>fixed<|>": "0.1",
            }
            rows += [
                (time, item, value, f"run{step}.csv", LOAD_TIMESTAMPS[0])
                for item, value in values.items()
            ]
            if n % 3 == 0:
                meter_time = time + timedelta(seconds=rng.choice([0, 1, -1, 59]))
                rows.append((meter_time, METER, str(n), "main.csv", LOAD_TIMESTAMPS[0]))
    return rows


def _generate_edge_case_rows(rng, n_rows):
    sources = ["a.csv", "b.csv", "記録.csv", "../up.csv", "長" * 100]
    load_timestamps = [
        *LOAD_TIMESTAMPS,
        LATER_LOAD_TIMESTAMP,
        "2025-02-30T00:00:00",
        "unknown",
    ]
    choices = (
        EDGE_CASE_TIMES,
        ITEMS + EDGE_CASE_ITEMS,
        EDGE_CASE_VALUES,
        sources,
        load_timestamps,
    )
    return [tuple(map(rng.choice, choices)) for _ in range(n_rows)]


def _generate_staged_rows(rng):
    def format_time(time):
        unpadded = (
            time
            and f"{time.year}/{time.month}/{time.day} {time.hour}:{time.minute}:{time.second}"
        )
        return time and rng.choice([unpadded, f"{time:%Y/%m/%d %H:%M:%S}"])

    corrections = [
        (t, item, "1", "fix.csv", rng.choice(["2020", *LOAD_TIMESTAMPS]))
        for t, item, *_ in _generate_series(rng)[::17]
    ]
    gap_times = [
        datetime(2025, 6, 1) + timedelta(seconds=second) for second in (0, 899, 1799)
    ]
    gap_rows = [
        (time, "new", None, "alone.csv", LOAD_TIMESTAMPS[0]) for time in gap_times
    ]
    hour_file_pairs = [
        (hour, f"link{n * 7 % 20}.csv") for n in range(20) for hour in (n, n + 1)
    ]
    overlap_chain_rows = [
        (datetime(2025, 6, 2, hour), "new", "1", file, LOAD_TIMESTAMPS[0])
        for hour, file in hour_file_pairs
    ]
    rows = [
        (format_time(time), *rest)
        for time, *rest in _generate_edge_case_rows(rng, 300)
        + corrections
        + gap_rows
        + overlap_chain_rows
    ]
    rows += [
        (text, "9<|>温度<|>", "1", "rejected.csv", LOAD_TIMESTAMPS[0])
        for text in [*INVALID_TIMES, "", "2025/01/01 00:00:00\n"]
    ]
    return [
        (seq_no, *row)
        for seq_no, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def write_site(folder):
    rng = random.Random(7)
    arrival_cutoff = datetime(2025, 5, 1)
    arrival_times = [
        arrival_cutoff - timedelta(seconds=1),
        arrival_cutoff,
        arrival_cutoff + timedelta(microseconds=120),
        EDGE_CASE_TIMES[0],
    ]
    stored_rows = _generate_series(rng) + _generate_edge_case_rows(rng, 400)
    stored_rows += stored_rows[::11]
    string_type = pa.string()
    timestamp_type = pa.timestamp("us")
    long_type = pa.int64()
    file_fields = {
        "file_path": string_type,
        "modified_at": timestamp_type,
        "file_bytes": pa.binary(),
    }
    reading_fields = dict.fromkeys(
        ["item", "reading_value", "source_file", "created_at"], string_type
    )
    tables = {
        "inbox_files": (
            file_fields,
            [
                (path, rng.choice(arrival_times), data)
                for path, data in _make_inbox().items()
            ],
        ),
        "delivery_files": (
            file_fields,
            [
                (path, arrival_times[0], data)
                for path, data in _make_deliveries().items()
            ],
        ),
        "export_lines": (
            {"file_path": string_type, "line_no": long_type, "line_text": string_type},
            _make_lines(),
        ),
        "staged_readings": (
            {"seq_no": long_type, "time_text": string_type, **reading_fields},
            _generate_staged_rows(rng),
        ),
        "stored_readings": (
            {"reading_time": timestamp_type, **reading_fields},
            stored_rows,
        ),
    }
    for name, (columns, rows) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)
