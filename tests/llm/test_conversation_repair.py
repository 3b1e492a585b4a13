import heapq
import random

from indicus.llm import conversation_repair, queries
from indicus.llm.conversation_repair import Turn


def cheapest(turns):
    """The same edits by a search over all states of the pattern, cheapest and alphabetically first ones first."""
    heap, seen = [(0, "", 0, "start")], set()
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in ("start", "user"):
            return cost, audit
        role = "assistant" if state == "assistant" else "user"
        after = "user" if role == "assistant" else "assistant"
        heapq.heappush(heap, (cost + 2, audit + "I", i, after))
        if i < len(turns):
            turn = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state))
            if not turn.must_go:
                edit, more = ("K", 0) if turn.role == role else ("R", 2)
                heapq.heappush(heap, (cost + more + turn.truncated, audit + edit, i + 1, after))
                if turn.role == "system" and state == "start":
                    heapq.heappush(heap, (cost + turn.truncated, audit + "K", i + 1, "system"))
    raise AssertionError("no repair")


def test_edits_are_the_cheapest_and_alphabetically_first():
    rng = random.Random(4)
    for _ in range(1500):
        turns = [Turn(rng.choice(["user", "assistant", "system", "tool"]), "", **{rng.choice(["blank", "truncated"]): rng.random() < 0.4})
                 for _ in range(rng.randint(0, 9))]
        for segment in (2, 64):  # short segments, as in a long conversation
            assert conversation_repair.cheapest_edits(turns, segment) == cheapest(turns)
    long = [Turn(rng.choice(["user", "assistant"]), "", truncated=rng.random() < 0.3) for _ in range(1000)]
    assert conversation_repair.cheapest_edits(long) == cheapest(long)


def test_faults_gaps_and_repaired_turns(spark):
    # made-up conversations with faults of every kind
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi"), (1, 1, "assistant", "Hi"), (1, 4, "user", " \n"), (1, 5, "user", "Bye!"),
        (2, 0, "system", "Be brief."), (2, 1, "assistant", "Yes?"),
        (3, None, None, "Who?"), (3, 7, "assistant", None),
        (None, 1, "user", "A."), (None, 0, "user", "B."), (None, 1, "user", "A."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:8] + ([tuple(t) for t in r.turns],) for r in conversation_repair.repair_conversations(turns, ids).collect()}
    assert got == {
        1: (2, 1, 1, 1, 2, 9, "KKDDKI", [("user", "Hello."), ("assistant", "Hi"), ("user", "Bye!"), ("assistant", "")]),
        2: (0, 0, 0, 0, 1, 2, "KIK", [("system", "Be brief."), ("user", ""), ("assistant", "Yes?")]),
        3: (0, 1, 0, 0, 1, 6, "DD", []),
        4: (0, 0, 0, 0, 0, 0, "", []),
        None: (0, 0, 1, 0, 2, 5, "KRD", [("user", "B."), ("assistant", "A.")]),
    }
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0
    digest = queries.repaired_conversations(turns, ids).where("conv_id = 4").first()
    assert digest.repaired_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # of an empty text
