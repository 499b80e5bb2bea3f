"""A small edge-case data mart: nulls, duplicates, ties, skewed keys, overlaps and boundary times.

All data is synthetic, including the personal details and the deliberately corrupted files.
"""

import codecs
import itertools
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from cardsentry import schemas
from cardsentry.functions.versions import OPEN_END
from tests.support.builders import ALWAYS_VALID, HEADER, make_workbook

CARDS = [f"card {n}" for n in range(14)]
ACCOUNTS = [f"account {n}" for n in range(14)]
CLIENTS = [f"client {n}" for n in range(14)] + ["Я", "😀", "\uffee"]
TERMINALS = [f"T{n}" for n in range(7)]
PASSPORTS = [f"passport {n}" for n in range(40)]
PHONES = [f"phone {n}" for n in range(90)]
CITIES = ["Alpha", "Alpha", "ALPHA", "Beta", "Гамма", " Beta", None]
EXPIRY_DATES = [
    date(2024, 2, 15),
    date(2024, 2, 22),
    date(2024, 3, 2),
    date(2024, 3, 3),
]
EXPIRY_DATES += [date(2024, 4, 1), date(2024, 4, 2), OPEN_END.date(), None]
GAPS_S = [0, 0, 0, 1, 59, 300, 599, 600, 601, 1199, 1200, 1201, 3600, 8599, 8600, 8601]
LONG_GAPS_S = [14400, 86399, 86400, 86401]

WATERMARK = datetime(2024, 2, 27, 12)
SECOND = timedelta(seconds=1)
CHANGE_TIMESTAMPS = [
    datetime(2020, 1, 1),
    *(datetime(2024, 2, day) for day in (1, 13, 15, 18, 21, 25)),
]


def tables(seed):
    """Generate the rows of each input table, keyed by table."""
    rng = Random(seed)
    choice = rng.choice

    def skewed_choice(values):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def make_account(key):
        return (key, choice(EXPIRY_DATES), choice([*CLIENTS, "stranger", None]))

    def make_card(key):
        return (choice([*CARDS, " card 1", None]), key)

    def make_client(key):
        names = (
            choice(["Doe", "Roe ", None]),
            choice(["Sam", ""]),
            choice(["Jo", None]),
        )
        details = (
            choice([*PASSPORTS, None, None]),
            choice(EXPIRY_DATES),
            choice([*PHONES, *[None] * 9]),
        )
        return (key, *names, choice([date(1980, 2, 29), None]), *details)

    def make_terminal(key):
        return (
            key,
            choice(["ATM", "ATM", None]),
            choice(CITIES),
            choice(["1; Main St", None]),
        )

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8)

    def generate_history(make_row, keys):
        rows = [(*make_row(key), *ALWAYS_VALID) for key in keys[:-2]]
        for _ in keys:
            end = choice(
                [
                    OPEN_END,
                    choice(CHANGE_TIMESTAMPS),
                    choice(CHANGE_TIMESTAMPS) - SECOND,
                    choice(CHANGE_TIMESTAMPS) - SECOND,
                ]
            )
            rows.append(
                (
                    *make_row(skewed_choice(keys)),
                    choice(CHANGE_TIMESTAMPS),
                    end,
                    choice("NNNY"),
                )
            )
        return add_duplicates(rows)

    def generate_source(make_row, keys, versions, key_index=0):
        existing = {row[key_index]: row[:-3] for row in versions}
        timestamps = [
            WATERMARK - SECOND,
            WATERMARK,
            WATERMARK + SECOND,
            datetime(2024, 3, 1),
        ]
        values = (
            choice([make_row(key), existing.get(key) or make_row(key)]) for key in keys
        )
        return [
            (*row, choice(timestamps), choice([*timestamps, None])) for row in values
        ]

    accounts = generate_history(make_account, ACCOUNTS)
    cards = generate_history(make_card, [*ACCOUNTS, "lost", "last"])
    clients = generate_history(make_client, CLIENTS)
    terminals = generate_history(make_terminal, TERMINALS)
    cards += [("hot", "firm", *ALWAYS_VALID), (CARDS[0], "nowhere", *ALWAYS_VALID)]
    accounts.append(("firm", date(2024, 2, 20), "owner", *ALWAYS_VALID))
    clients.append((*make_client("owner"), *ALWAYS_VALID))

    snapshots = []
    for day in range(24, 29):
        terminal_ids, snapshot_ts = rng.choices([*TERMINALS, "T9"], k=9), datetime(
            2024, 2, day
        )
        update_times = [
            None,
            None,
            snapshot_ts + timedelta(hours=9),
            snapshot_ts + timedelta(hours=30),
        ]
        snapshots += [
            (*row[:-2], snapshot_ts, choice(update_times))
            for row in generate_source(make_terminal, terminal_ids, terminals)
        ]

    transactions = _transactions(rng, skewed_choice)
    watermarked_tables = ["ACCOUNTS", "CARDS", "CLIENTS"]
    entry_dates = [date(2023, 1, 1), date(2024, 2, 15), date(2024, 2, 22)]
    rows = {
        schemas.TRANSACTIONS: add_duplicates(transactions) + transactions[5:6] * 120,
        schemas.BLACKLIST: [
            (choice(entry_dates), choice([*PASSPORTS[:9], None])) for _ in range(14)
        ],
        schemas.LANDING_FILES: [
            (path, WATERMARK, content) for path, content in landing_files().items()
        ],
        schemas.ACCOUNTS_HIST: accounts,
        schemas.CARDS_HIST: cards,
        schemas.CLIENTS_HIST: clients,
        schemas.TERMINALS_HIST: terminals,
        schemas.SRC_ACCOUNTS: generate_source(
            make_account, [*ACCOUNTS[2:], "firm", "new"], accounts
        ),
        schemas.SRC_CARDS: generate_source(
            make_card, rng.choices([*ACCOUNTS, "new"], k=20), cards, 1
        ),
        schemas.SRC_CLIENTS: generate_source(
            make_client, [CLIENTS[0], *CLIENTS[3:], "owner", "new"], clients
        ),
        schemas.SRC_TERMINALS: add_duplicates(snapshots),
        schemas.LOAD_MARKS: [
            *(("BANK", name, WATERMARK) for name in watermarked_tables),
            ("MART", "REP_FRAUD", datetime(2024, 2, 16, 23)),
            ("LEGACY", "TERMINALS", datetime(2030, 1, 1)),
        ],
    }
    rows[schemas.PUBLISHED_REPORT] = add_duplicates(
        _generate_report_rows(rng, transactions, clients)
    )
    return {
        table: table_rows + _build_source_renewals().get(table, [])
        for table, table_rows in rows.items()
    }


def _generate_report_rows(rng, transactions, clients):
    """Generate report rows at transaction times, about half of them for the hot card's owner."""
    rows = []
    for _, timestamp, *_ in rng.sample(transactions, 400):
        _, *names, _, passport, _, phone = rng.choice(
            [clients[-1], rng.choice(clients)]
        )[:8]
        full_name = " ".join(name or "" for name in names)
        rows.append(
            (
                timestamp,
                passport,
                full_name,
                phone,
                rng.choice("01234"),
                timestamp.date(),
            )
        )
    return rows


def _build_source_renewals():
    """Build an account and a passport renewed in the source tables but not in the history tables."""
    client_fields = ("renewer", "Poe", "Al", None, None, "renewed")
    expiry_date = date(2024, 2, 15)
    return {
        schemas.CARDS_HIST: [(CARDS[1], "renewed", *ALWAYS_VALID)],
        schemas.ACCOUNTS_HIST: [("renewed", expiry_date, "renewer", *ALWAYS_VALID)],
        schemas.CLIENTS_HIST: [(*client_fields, expiry_date, None, *ALWAYS_VALID)],
        schemas.SRC_ACCOUNTS: [
            ("renewed", date(2024, 2, 20), "renewer", WATERMARK, None)
        ],
        schemas.SRC_CLIENTS: [(*client_fields, None, None, WATERMARK, None)],
    }


def _transactions(rng, skewed_choice):
    choice = rng.choice
    transaction_ids = iter(rng.sample(range(5000), 5000))
    rows = []
    for card in ["hot", *CARDS, "unknown", None]:
        timestamp = datetime(2024, 2, 12, 23)
        for _ in range(130 if card == "hot" else 16):
            timestamp += SECOND * choice(
                GAPS_S + LONG_GAPS_S[:2] if card == "hot" else LONG_GAPS_S
            )
            amount = Decimal(choice([50, 500]))
            is_probing = rng.random() < 0.4
            burst_size = choice([3, 4, 4, 4, 6]) if is_probing else choice([1, 2, 3])
            for step in range(burst_size):
                timestamp += SECOND * choice(GAPS_S[:9] if is_probing else GAPS_S)
                amount -= choice([Decimal("0.01"), *[10] * 8, 0])
                oper_type = choice(
                    ["WITHDRAW"] * 6 + ["PAYMENT", "DEPOSIT", "payment", None]
                )
                oper_result = choice(
                    ["SUCCESS"] * 6 + ["REJECT", "REJECT", "reject", None]
                )
                late_days = choice([0] * 7 + [-1, 1, 3, 30])
                rows.append(
                    (
                        str(next(transaction_ids)),
                        timestamp,
                        choice(
                            [amount] * 30
                            + [None, -amount, Decimal("9999999999999999.99")]
                        ),
                        card,
                        oper_type,
                        (
                            "REJECT"
                            if is_probing and step < burst_size - 1
                            else oper_result
                        ),
                        skewed_choice([*TERMINALS, "T9", None]),
                        min(
                            timestamp.date() + timedelta(days=late_days),
                            date(2024, 2, 28),
                        ),
                        choice([True, False, False, False, *[None] * 16]),
                    )
                )
    return rows


def landing_files():
    """Return the content of each landing file as bytes, keyed by path."""
    transaction_ids = itertools.count(9000)

    def make_line(
        timestamp="2024-03-01 10:00:00",
        amount="1,5",
        rest="hot;WITHDRAW;SUCCESS;T1",
        txn_id=None,
    ):
        return f"{next(transaction_ids) if txn_id is None else txn_id};{timestamp};{amount};{rest}"

    def make_file(*lines, newline="\n"):
        return newline.join([HEADER, *lines]).encode()

    amounts = [
        "",
        "-0,01",
        "812,9",
        "007",
        "9" * 16 + ",99",
        "9" * 17,
        "12.50",
        "1 200,00",
        "1,",
    ]
    amounts += [",5", "1,234", "+1", "-", "1e3", " 1", "١٢", "5\u2028", "5\r"]
    amount_lines = [make_line(amount=amount) for amount in amounts]
    duplicate_id_lines = [
        make_line(txn_id="twice"),
        make_line(txn_id="twice", amount="2"),
    ]
    timestamps = ["2024-02-30 10:00:00", "2024-03-01 24:00:00", "2024-03-01 23:59:60"]
    timestamps += [
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00 ",
        "",
        "0000-01-01 00:00:00",
    ]
    timestamps += ["2024-3-1 1:00:00", "2024-03-10 02:30:00", "2024-02-14 00:00:01"]
    terminal_rows = [
        ("id", "type", "city", "address"),
        ("T1", "ATM", "Beta", 'a; "b"\r\n<c>'),
        ("T1", "ATM", "Beta", 'a; "b"\r\n<c>'),
        ("T1", "POS", " Beta ", None),
        (77, None, "Гамма", 12.0),
        (None, "ATM", "Alpha", "no id"),
        ("", "", "", "", "only a note"),
        (),
        ("T0", "", "Alpha", "x", "a note"),
    ]
    blacklist_rows = [
        ("date", "passport"),
        ("2024-02-29", "passport 20"),
        (45351.75, "passport 20"),
    ]
    blacklist_rows += [
        (45000, 1234567890),
        ("45000", "a"),
        ("2024-02-30", "b"),
        ("2024-2-3", "c"),
    ]
    blacklist_rows += [
        (None, "d"),
        ("2024-03-01", None),
        (1e300, "e"),
        ("2023-01-01", "passport 1"),
    ]
    return {
        "a/transactions_01032024.txt": codecs.BOM_UTF8
        + make_file(*amount_lines, "", *duplicate_id_lines),
        "a/deep/er/transactions_x_29022024.txt": make_file(
            *map(make_line, timestamps), "", "", newline="\r\n"
        ),
        "b/transactions_01032024.txt": make_file(
            make_line(txn_id="twice", amount="3"),
            make_line(txn_id=""),
            make_line(rest=";;;"),
            make_line(rest="a;b;c"),
            make_line(rest='"a;b";c;d;e'),
            make_line(rest="карта ;withdraw; SUCCESS;T\r1"),
            " ",
            " ",
            *(
                make_line(txn_id=str(n), timestamp="2024-03-01 09:00:00")
                for n in range(30)
            ),
        ),
        "_b/.c/re sent: [1]%20/transactions_29022024.txt": make_file(
            make_line(txn_id="twice", amount="4")
        ),
        "transactions_02032024.txt": make_file(
            make_line("2024-03-02 01:00:00"), make_line("2024-03-01 09:59:00")
        ),
        "b/transactions_02032024.txt": b"",
        "b/transactions_31022024.txt": make_file(make_line()),
        "b/transactions_.txt": make_file(make_line()),
        "b/transactions_001032024.txt": make_file(make_line()),
        "b/Transactions_01032024.TXT": make_file(make_line()),
        "b/transactions_28022024.txt.backup": make_file(make_line()),
        "transactions_01032024.txt/notes.txt.gz": b"not a feed",
        "a/terminals_01032024.xlsx": make_workbook(
            {"cover": [("x",)], "terminals": terminal_rows}
        ),
        "b/terminals_01032024.xlsx": make_workbook(
            {"terminals": terminal_rows}, shared=True
        ),
        "a/terminals_02032024.xlsx": make_workbook(
            {"terminals": [*terminal_rows[:2], ("T2", "ATM", "Alpha")]}
        ),
        "b/terminals_02032024.xlsx": make_workbook({"terminals": terminal_rows})[:300],
        "c/terminals_02032024.xlsx": make_workbook({"Terminals": terminal_rows}),
        "c/terminals_29022024.xlsx": b"",
        "c/terminals_final.xlsx": make_workbook({"terminals": terminal_rows}),
        "a/passport_blacklist_01032024.xlsx": make_workbook(
            {"blacklist": blacklist_rows}, shared=True
        ),
        "a/passport_b.xlsx": make_workbook(
            {"blacklist": [(), ("2024-01-05", "passport 21")]}
        ),
        "b/passport_bl_02032024.xlsx": make_workbook({"blacklist": blacklist_rows[:1]}),
    }
