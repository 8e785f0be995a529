"""Secret scan on made-up source, configuration and prose; every credential is invented for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from bankwatch.llm.secret_scan import find_secrets, secrets_in


def literals(text):
    return [(text[s["start"] : s["end"]], s["name"]) for s in secrets_in(text) if s["kind"] == "literal"]


@pytest.mark.parametrize("text, expected", [
    # Constants reach a sensitive name through others.
    ('part = "hV7#kq2pQ"\nother = part\ndb_password = other + "!9xWz#12"', {("hV7#kq2pQ", "db_password")}),
    # The name is assigned anew before the use, so the first value is harmless.
    ('part = "hV7#kq2pQ"\npart = "plain words"\nprint(part)', set()),
    ('part = "hV7#kq2pQ"\npart += "zz91!kk"\nclientSecret: ${part}', {("hV7#kq2pQ", "clientSecret"), ("zz91!kk", "clientSecret")}),
    ("<passphrase>q9!Lm2#rT</passphrase>", {("q9!Lm2#rT", "passphrase")}),
    ('conf["auth_key"] = "a9#fK2$mQx1"', {("a9#fK2$mQx1", "auth_key")}),
    ('{"signing-key": "Zk3!pq9$Lm2", "public-key": "Zk3!pq9$Lm3"}', {("Zk3!pq9$Lm2", "signing-key")}),
    ("passphrase_hint = 'name of my 1st pet'", set()),
    ('db_pwd = "changeme-now1"', set()),
    ("The key: whatever opens the door. Note: nothing else", set()),
])
def test_literals_by_the_names_they_reach(text, expected):
    found = set(literals(text))
    # The second part of the first case is found by the plain pattern or the lexer, whichever is longer.
    assert expected <= found if expected else not found


def test_plain_patterns_match_their_definition(spark):
    pick = random.Random(5)
    bits = ["password", "PASSWD", "Secret", "token", "api_key", "ApiKey", "=", ":", " ", '"', "'", "abcd", "12ef", "AKIA", "XYZ9",
            "0123456789abcdef", "\n", "é", "ſ", "K", "😀", "."]
    texts = [None, "", "a" * 200_000, "key = " * 20_000, "token=secret: abcdefgh1", 'x = "' * 9999]
    texts += ["".join(pick.choice(bits) for _ in range(pick.randrange(60))) for _ in range(400)]
    rules = {
        "assign": (r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
                   r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    # Repeated rows, and columns whose names clash with the result's.
    df = spark.createDataFrame([(i % 300, t, i) for i, t in enumerate(texts)], "id long, text string, secrets int").repartition(3)
    found = find_secrets(df).withColumn("id", F.col("id")).collect()
    assert len(found) == len(texts)
    plain = lambda text: sorted(
        (m.start(), list(rules).index(kind), m.end())
        for kind, (rule, group, least) in rules.items() for m in re.finditer(rule, text or "") if len(m[group]) >= least
    )
    got = sorted((r.text or "", [(s.start, list(rules).index(s.kind), s.end) for s in r.secrets if s.kind != "literal"]) for r in found)
    assert got == sorted((t or "", plain(t)) for t in texts)
    assert find_secrets(df.limit(0)).count() == 0
