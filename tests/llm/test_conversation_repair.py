import hashlib
import random
import re
from functools import lru_cache

from ordermill.llm import conversation_repair as cr
from ordermill.llm.turn_edits import BLANK, DUPLICATE, OK, ROLES, TRUNCATED, cheapest_edits, symbol

SCHEMA = "conv_id long, turn long, role string, text string, audit string, part int"


def by_hand(turns):
    """Cost and letters of the cheapest edits, over all ways; ``turns`` are (initial, fault)."""

    @lru_cache(None)
    def best(at, made, inserted):
        ways = []
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", made):
            ways.append((0, ""))
        step = lambda letter, cost, rest: ways.append((cost + rest[0], letter + rest[1]))
        if inserted < 3:
            for role in "ua":
                step("I", 3, best(at, short(made + role), inserted + 1))
        if at < len(turns):
            initial, fault = turns[at]
            step("D", 4, best(at + 1, made, 0))
            if fault not in (BLANK, DUPLICATE):
                more = 3 * (fault == TRUNCATED)
                step("K", more, best(at + 1, short(made + initial), 0))
                for role in "ua":
                    step("R", 3 + more, best(at + 1, short(made + role), 0))
        return min(ways, default=(10**6, ""))

    def short(made):  # as good as the whole for what may follow
        if not re.fullmatch("s?(ua)*u?", made):
            return "x"
        return made if len(made) < 4 else made[-2:] if made.endswith("a") else "uau"

    return best(0, "", 0)


def test_cheapest_edits_against_all_ways():
    random.seed(2)
    for _ in range(400):
        turns = []
        for _ in range(random.randint(0, 5)):
            turns += [(random.choice("sua-"), random.choice([OK, OK, BLANK, DUPLICATE, TRUNCATED]))] * random.choice([1, 1, 1, 2, 3])
        symbols = bytes(symbol("sua-".index(r), f) for r, f in turns)
        assert cheapest_edits(symbols) == by_hand(tuple(turns)), turns


def test_long_runs():
    user = bytes([symbol(ROLES.index("u"), OK)])
    for n in (1, 2, 5000, 100_001):
        cost, letters = cheapest_edits(user * n)
        assert (cost, len(letters)) == (3 * (n // 2) + 3 * (n % 2), n + n % 2)


def repaired(letters, rows):
    """Roles and texts after the edits."""
    made, at = [], iter(rows)
    for letter in letters:
        role, text = (None, "") if letter == "I" else next(at)
        if letter != "D":
            before = made[-1][0] if made else ""
            made.append((role if letter == "K" else "assistant" if before.startswith("u") else "user", text))
    return made


# Made-up turns: some blank, cut short, repeated or out of turn.
CONVERSATIONS = {
    1: [(0, "user", "Hi."), (1, "assistant", "Yes?"), (2, "user", "No"), (3, "assistant", "Well.\n ")],
    2: [(None, "user", "First!"), (3, "user", " \t\x0b"), (3, "user", "So."), (70_000, "user", "So."), (70_001, "assistant", "One: 1.")],
    3: [(5, None, None), (5, "", "")],
    4: [(0, "system", "Be kind."), (1, "assistant", "Fine."), (1, "assistant", "Fine."), (4, "tool", "42.")],
    None: [(0, "user", "Whose?"), (1, "assistant", "\xa0")],
}


def test_conversations_end_to_end(spark):
    rows = [(c, *t, "x", 1) for c, turns in CONVERSATIONS.items() for t in turns]
    random.seed(1)
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.conv_id: r for r in cr.repair_digests(turns).collect()}
    assert set(got) == set(CONVERSATIONS)
    for conv, turns_ in CONVERSATIONS.items():
        seen, faults = set(), []
        for _, role, text in turns_:
            role, text = role or "", text or ""
            stripped = text.strip(" \t\n\x0b\f\r")
            faults.append(BLANK if not stripped else DUPLICATE if (role, text) in seen else OK if stripped[-1] in ".!?" else TRUNCATED)
            seen.add((role, text))
        initials = [(r or "-")[0] if (r or "-")[0] in ROLES else "-" for _, r, _ in turns_]
        cost, letters = by_hand(tuple(zip(initials, faults)))
        row, numbers = got[conv], {t for t, _, _ in turns_ if t is not None}
        assert (row.cost, row.audit) == (cost, letters), conv
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED))
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        lines = "\n".join(f"{r}:{t}" for r, t in repaired(letters, [(r, t or "") for _, r, t in turns_]))
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_no_conversations(spark):
    assert cr.repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0
