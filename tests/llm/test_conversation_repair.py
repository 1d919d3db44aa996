import hashlib
import heapq
import random
import re

from quarry.llm.conversation_repair import ENDS, digest_turns, edited, parse, parse_conversations, repaired_turns, turn_cell


def plain_repair(turns):
    """Cheapest (cost, audit) by trying edits one by one in order of cost, then audit; turns are (initial, fault)."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = (at, len(roles) > 0, roles[-1:])
        if state in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(state)
        for x in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + x))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + initial))
                for x in "ua":
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, roles + x))


def cheapest(turns):
    whole = parse(turn_cell(*t) for t in turns)
    return min(whole[0, b] for b in ENDS)


def test_cheapest_repairs_equal_a_plain_search():
    r = random.Random(1)
    for _ in range(3000):
        turns = [(r.choice("suax"), r.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(r.randint(0, 9))]
        assert cheapest(turns) == plain_repair(turns), turns


def test_audits_rebuild_the_conversation():
    turns = [("system", "s"), ("assistant", "x"), ("user", "y"), ("user", "z")]
    assert list(edited("KIKKDI", iter(turns))) == [("K", "system", "s"), ("I", "user", ""), ("K", "assistant", "x"), ("K", "user", "y"), ("I", "assistant", "")]


def test_conversations_of_all_kinds(spark):
    # Made-up turns; the longest conversation is spread over several tasks.
    r = random.Random(2)
    ends = ["fine.", "Really?", "cut off", " ", "same text!"]
    rows = [(c, t if r.random() > 0.05 else None, r.choice(["user", "assistant", "user", "assistant", "system", None]), r.choice(ends) + (str(r.randrange(4)) + "." if r.random() < 0.7 else ""))
            for c in range(60) for t in range(r.randint(1, 12)) if r.random() > 0.1]
    rows += [(1000, t, "user" if t % 2 else "assistant", f"line {t}.") for t in range(6000)]
    rows += [(None, 1, "user", None), (None, 2, "user", "hi there."), (1001, 5, "user", "word " * 100_000 + "."), (1001, 5, "user", "word " * 100_000 + ".")]
    turns = spark.createDataFrame([(*x, 1, "x") for x in rows], "conv_id long, turn long, role string, text string, conv int, digest string").repartition(5)
    parsed = parse_conversations(turns)
    repaired = repaired_turns(turns, parsed)
    digests = {r.conv_id: r.repaired_sha256 for r in digest_turns(repaired).collect()}
    got = {r.conv_id: r for r in parsed.collect()}
    assert set(got) == {x[0] for x in rows}
    for conv, found in got.items():
        own = [(t, role or " ", " " if text is None else text) for c, t, role, text in rows if c == conv]
        own.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], hashlib.sha256(x[2].encode()).hexdigest()))
        seen, faults = set(), []
        for _, role, text in own:
            faults.append("blank" if not text.strip() else "duplicate" if (role, text) in seen else "" if text.strip()[-1] in ".!?" else "truncated")
            seen.add((role, text))
        initials = "".join(role[0] for _, role, _ in own)
        numbers = {t for t, *_ in own if t is not None}
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [found.blank, found.duplicate, found.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found.illegal == sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(own) - 1))
        assert (found.cost, found.audit) == (cheapest if conv == 1000 else plain_repair)(list(zip(initials, faults)))
        lines = [f"{role}:{text}" for _, role, text in edited(found.audit, ((role, text) for _, role, text in own))]
        assert digests.get(conv, hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert parse_conversations(turns.limit(0)).count() == 0
