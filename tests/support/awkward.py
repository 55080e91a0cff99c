"""Generate a small synthetic bank dataset with a high rate of edge cases.

Timestamps fall on a coarse grid with one second of jitter, so ties and boundary values are common.
The data has frequent nulls and duplicate rows, card numbers that differ only in padding, and one
hot card with a third of the transactions. Time ranges cross midnight and the European DST gap.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from nightledger.model import OPEN_END
from tests.support.calendar import SAMPLE_WATERMARK

FIRST_DAY = datetime(2025, 3, 28)
FILE_DATES = (date(2025, 4, 1), date(2025, 4, 2), date(2025, 4, 4))
CITIES = ("Тверь", "Тверь", "Тверь", "ТВЕРЬ", "Псков", "нет данных")

# Synthetic CSV lines that are deliberately malformed.
MALFORMED_LINES = (
    None,
    "",
    " ",
    "id;date;amount;card;type;result;terminal",
    "9;2025-04-01 10:00:00;5;K1;PAYMENT;SUCCESS",
    "9;2025-04-01 10:00:00;5;K1;PAYMENT;SUCCESS;T1;",
    ";2025-04-01 10:00:00;5;K1;PAYMENT;SUCCESS;T1",
    "9;2025-02-30 10:00:00;5;K1;PAYMENT;SUCCESS;T1",
    "9;2025-04-01 24:00:00;5;K1;PAYMENT;SUCCESS;T1",
    "9;2025-4-1 10:00:00;5;K1;PAYMENT;SUCCESS;T1",
    "9;2025-04-01 10:00:00 ;5;K1;PAYMENT;SUCCESS;T1",
    "9;2025-04-01 10:00:00;5.5;K1;PAYMENT;SUCCESS;T1",
    "9;2025-04-01 10:00:00;5,;K1;PAYMENT;SUCCESS;T1",
    "9;2025-04-01 10:00:00;12345678901234567;K1;PAYMENT;SUCCESS;T1",
    '9;2025-04-01 10:00:00;"5;5";K1;PAYMENT;SUCCESS',
)


def make_edge_case_bank(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables, keyed by table name."""
    return _BankGenerator(random.Random(seed)).tables()


class _BankGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def tables(self) -> dict[str, list[tuple]]:
        histories = {
            "cards": self.history(40, self.padded_card, self.card),
            "accounts": self.history(30, "A{}".format, self.account),
            "clients": self.history(60, "C{}".format, self.client),
        }
        return {
            **{f"dim_{name}_hist": rows for name, rows in histories.items()},
            "dim_terminals_hist": self.history(12, "T{}".format, self.terminal),
            "src_cards": self.source(44, "K{} ".format, self.card, histories["cards"]),
            "src_accounts": self.source(
                33, "A{}".format, self.account, histories["accounts"]
            ),
            "src_clients": self.source(
                64, "C{}".format, self.client, histories["clients"]
            ),
            "fct_transactions": self.with_repeats(
                [self.transaction(FIRST_DAY) for _ in range(9000)]
            ),
            "fct_blacklist": self.with_repeats(
                [(self.passport(), self.time()) for _ in range(14)]
            ),
            "transaction_lines": self.files("transactions_{}.csv", 1, 150, self.line),
            "terminal_sheets": self.files(
                "terminals_{}.xlsx", 2, 11, self.terminal_row
            ),
            "blacklist_sheets": self.files(
                "passport_blacklist_{}.xlsx", 2, 6, self.blacklist_row
            ),
        }

    def maybe(self, value):
        return None if self.chance.random() < 0.06 else value

    def name(self, prefix: str, cardinality: int) -> str | None:
        return self.maybe(f"{prefix}{self.chance.randrange(cardinality)}")

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + [row for row in rows if self.chance.random() < 0.08]
        self.chance.shuffle(rows)
        return rows

    def time(self, first_day: datetime = FIRST_DAY, days: int = 4) -> datetime:
        minutes = self.pick((-30, -30, 120)) + 5 * self.chance.randrange(13)
        seconds = self.pick((0, 0, 0, 1, -1))
        return first_day + timedelta(
            self.chance.randrange(days), seconds, minutes=minutes
        )

    def expiry(self) -> datetime | None:
        near_term_dates = (
            self.time(),
            datetime(2025, 4, 1),
            datetime(2025, 4, 20),
            datetime(2025, 5, 1),
        )
        return self.maybe(self.pick(near_term_dates + (datetime(2030, 1, 1),) * 6))

    def passport(self) -> str | None:
        number = f"0000 {self.chance.randrange(160):06d}"
        return self.maybe(self.pick((number,) * 20 + ("", number.replace(" ", ""))))

    def padded_card(self, number: int) -> str:
        return f"K{number}" + self.pick((" ",) * 5 + ("", "  "))

    def card(self) -> tuple:
        return (self.name("A", 33),)

    def account(self) -> tuple:
        return self.expiry(), self.name("C", 64)

    def client(self) -> tuple:
        names = (self.name(part, 2) for part in ("Фамилия", "Имя ", "Отчество"))
        phone = self.pick((self.name("+7 000 ", 60), "+7 000 000-00-00") * 5 + ("",))
        return (
            *names,
            self.maybe(datetime(1900, 1, 1)),
            self.passport(),
            self.expiry(),
            phone,
        )

    def terminal(self) -> tuple:
        address = self.pick((' д. 1; "А" & <Б>\r\n_x0041_ ', "д. 2", "д. 2", ""))
        return self.maybe("POS"), self.maybe(self.pick(CITIES)), self.maybe(address)

    def history(self, num_keys: int, make_key, make_attributes) -> list[tuple]:
        rows = []
        for i in range(num_keys):
            start_times = [self.pick((datetime(2025, 3, 1),) * 4 + (self.time(),))]
            for _ in range(self.pick((0, 0, 0, 0, 1, 1, 3))):
                start_times.append(
                    self.pick((self.time(), self.time(), start_times[-1]))
                )
            attributes = make_attributes()
            for start_time in start_times:
                attributes = self.pick(
                    (attributes, make_attributes(), make_attributes())
                )
                end_time = self.pick((OPEN_END,) * 4 + (self.time() - timedelta(1),))
                rows.append(
                    (
                        make_key(i),
                        *attributes,
                        start_time,
                        end_time,
                        self.pick((0,) * 18 + (1, 2)),
                    )
                )
        return self.with_repeats(rows)

    def source(
        self, num_keys: int, make_key, make_attributes, history: list[tuple]
    ) -> list[tuple]:
        history_by_key = {row[0]: row for row in history}
        rows = []
        for key in map(
            make_key, self.chance.sample(range(num_keys), num_keys * 4 // 5)
        ):
            timestamps = (
                None,
                SAMPLE_WATERMARK,
                self.time(),
                self.time(SAMPLE_WATERMARK),
            )
            row = (
                key,
                *make_attributes(),
                self.pick(timestamps),
                self.pick(timestamps),
            )
            rows.append(
                self.pick((row, (*history_by_key[key][:-2], None)))
                if key in history_by_key
                else row
            )
        return rows

    def transaction(self, first_day: datetime) -> tuple:
        amount = self.pick(
            (Decimal(self.chance.randrange(-200, 4000)) / 100,) * 30
            + (
                Decimal("0.00"),
                Decimal("5.50"),
                Decimal("5.50"),
                Decimal("9999999999999999.99"),
            )
        )
        return (
            str(self.chance.randrange(12000)),
            self.time(first_day),
            self.pick(
                ("K0", self.name("K", 46), self.name("K", 46)) * 20 + ("K1 ", "")
            ),
            self.maybe(self.pick(("PAYMENT", "WITHDRAW", "DEPOSIT", "payment"))),
            self.maybe(amount),
            self.maybe(self.pick(("REJECT",) * 12 + ("SUCCESS",) * 7 + ("reject",))),
            self.name("T", 14),
        )

    def files(
        self, name_template: str, first_row_number: int, rows_per_file: int, make_row
    ) -> list[tuple]:
        return [
            (
                name_template.format(f"{file_date:%Y%m%d}_{part}"),
                file_date,
                row_number,
                *make_row(file_date),
            )
            for file_date in FILE_DATES
            for part in range(2)
            for row_number in range(first_row_number, first_row_number + rows_per_file)
        ]

    def line(self, file_date: date) -> tuple:
        if self.chance.random() < 0.1:
            return (self.pick(MALFORMED_LINES),)
        first_day = datetime.combine(file_date, datetime.min.time()) - timedelta(2)
        trans_id, timestamp, card, operation_type, amount, result, terminal = (
            self.transaction(first_day)
        )
        formatted_amount = amount and str(amount).replace(".", ",")
        fields = (
            trans_id,
            timestamp,
            formatted_amount,
            card,
            operation_type,
            result,
            terminal,
        )
        return (";".join(str(field or "") for field in fields),)

    def terminal_row(self, file_date: date) -> tuple:
        return self.name("T", 16), *self.terminal()

    def blacklist_row(self, file_date: date) -> tuple:
        blacklisted_at = datetime.combine(file_date, datetime.min.time()) - timedelta(
            self.chance.randrange(4)
        )
        return self.maybe(blacklisted_at), self.passport()
