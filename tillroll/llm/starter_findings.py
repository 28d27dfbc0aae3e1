"""Synthetic labelled findings for training a secret scanner before real ones have been reviewed.

All values are randomly generated. Positive examples are fake keys in publicly documented formats.
Negative examples are common false positives: digests, ids, names and placeholders.
"""

import random
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.credentials import DICTIONARY, KEY_PREFIXES, Finding

_HEX = "0123456789abcdef"
_BASE36 = string.ascii_uppercase + string.digits
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

# Field names that typically hold secrets, and those that hold harmless opaque values.
_SECRET_NAMES = """
    token access_token auth_token api_key apiKey apikey key secret client_secret SECRET_KEY
    aws_secret_access_key private_key credential credentials Authorization Bearer
    """.split()
_PASSWORD_NAMES = "password passwd pwd db_password PASSWORD passphrase".split()
_NON_SECRET_NAMES = """
    commit revision sha1 sha256 md5 checksum digest hash etag integrity fingerprint uuid id
    request_id trace_id build version order serial base64
    """.split()
_PLACEHOLDERS = """
    changeme password required ******** xxxxxxxxxxxxxxxxxxxxxxxx 00000000000000000000000000000000
    0123456789abcdef0123456789abcdef abcdefghijklmnopqrstuvwxyz123456 <your-token> ${API_KEY}
    {{secret}} YOUR_API_KEY_HERE your_token_here os.environ[ process.env.TOKEN [REDACTED] [SECRET]
    """.split()
# Paths with no signal, paths where secrets often leak, and paths prone to false positives.
_NEUTRAL_PATHS = [
    "",
    "",
    "crawl",
    "forum/thread",
    "src/main.py",
    "scripts/run.sh",
    "notes.txt",
]
_SECRET_PATHS = [".env", "config/production.yml", "deploy/credentials", "settings.py"]
_NON_SECRET_PATHS = [
    "package-lock.json",
    "docs/example.md",
    "tests/fixtures.py",
    "CHANGELOG.md",
]


def generate_starter_findings(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate a class-balanced training set for :func:`tillroll.llm.credentials.train`."""
    generator = _FindingGenerator(seed)
    labels = [i % 2 == 0 for i in range(count)]
    rows = [
        {**generator.finding(label)._asdict(), "is_secret": label} for label in labels
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _FindingGenerator(random.Random):
    def finding(self, is_secret: bool) -> Finding:
        """Generate a value surrounded by filler text and preceded by its field name, if any."""
        name, value = self.secret() if is_secret else self.look_alike()
        before = f"{self.prose()} "
        after = self.choice([" ", "\n", ". "]) + self.prose()
        if name in _PASSWORD_NAMES and self.random() < 0.2:
            before = f"{before}postgres://{self.word()}:"
            after = f"@{self.word()}.org{after}"
        elif name:
            quote = self.choice(["", "'", '"'])
            before += name + self.choice(["=", " = ", ": ", " "]) + quote
            after = quote + after
        indicative_paths = (
            _SECRET_PATHS if is_secret == (self.random() < 0.8) else _NON_SECRET_PATHS
        )
        return Finding(
            self.choice(_NEUTRAL_PATHS + indicative_paths), before, value, after
        )

    def secret(self) -> tuple[str, str]:
        """Return an optional field name and a secret. Hex values always get a secret field name."""
        name = self.choice(_SECRET_NAMES)
        optional_name = self.choice(["", name])
        pem_body = "\n".join(self.text(_BASE64, 64) for _ in range(self.randint(1, 6)))
        choices = [
            (optional_name, self.choice(KEY_PREFIXES[:2]) + self.text(_BASE32, 16)),
            (optional_name, self.choice(KEY_PREFIXES[:2]) + self.text(_BASE36, 16)),
            (
                optional_name,
                self.choice(KEY_PREFIXES[2:-1])
                + self.text(_BASE62, 20, 24, 36, 48, 90),
            ),
            (optional_name, self.text(self.choice([_BASE62, _BASE64]), 24, 32, 40, 64)),
            (name, self.text(_HEX, 32, 40, 64)),
            (
                name,
                self.choice(
                    [self.text(_HEX, 20, 40), self.text(_BASE36, 20, 32), self.uuid()]
                ),
            ),
            ("", f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----"),
            (
                self.choice(_PASSWORD_NAMES),
                self.text(_BASE62 + "!#$%*", 8, 10, 12, 16, 20),
            ),
            (
                self.choice(_PASSWORD_NAMES),
                self.word().title() + self.text("0123456789!", 2, 4),
            ),
        ]
        return self.choice(choices)

    def look_alike(self) -> tuple[str, str]:
        """Return an optional field name and a harmless value that resembles a secret."""
        name = self.choice(_NON_SECRET_NAMES)
        secret_name = self.choice(_SECRET_NAMES + _PASSWORD_NAMES)
        optional_name = self.choice(["", name])
        words = self.sample(DICTIONARY, self.randint(3, 5))
        identifiers = [
            "".join(map(str.title, words)),
            "_".join(words),
            "_".join(words).upper(),
        ]
        pseudowords = [self.word() for _ in range(self.randint(3, 5))]
        choices = [
            (optional_name, self.text(_HEX, 16, 32, 40, 64)),
            (optional_name, self.choice([self.uuid(), self.text(_HEX, 40).upper()])),
            (name, self.text(self.choice([_BASE62, _BASE64, _BASE36]), 16, 24, 44, 88)),
            (secret_name, self.choice(_PLACEHOLDERS + words + pseudowords)),
            (self.choice(["", secret_name]), self.choice(identifiers)),
            (
                optional_name,
                self.choice("/-_").join([*words, str(self.randrange(2030))]),
            ),
            (
                "",
                self.choice(
                    ["".join(pseudowords).upper(), "".join(map(str.title, pseudowords))]
                ),
            ),
            ("", pseudowords[0][:2].upper() + "".join(pseudowords)),
            (
                self.choice(["", secret_name]),
                self.choice(KEY_PREFIXES) + self.choice("Xx0") * 16,
            ),
        ]
        return self.choice(choices)

    def text(self, alphabet: str, *lengths: int) -> str:
        """Generate a random string from ``alphabet`` with a length chosen from ``lengths``."""
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def uuid(self) -> str:
        """Generate a random UUID."""
        return str(uuid.UUID(int=self.getrandbits(128), version=4))

    def word(self) -> str:
        """Generate a pronounceable pseudoword."""
        syllables = (
            self.choice("bcdfghlmnprstvw")
            + self.choice("aeiou")
            + self.text("hlnrst", 0, 1, 1, 2)
            for _ in range(self.randint(1, 3))
        )
        return "".join(syllables)

    def prose(self) -> str:
        """Generate up to three filler words."""
        return " ".join(self.word() for _ in range(self.randrange(4)))
