"""Synthetic training examples for corpora that have no labelled secrets.

All values are randomly generated. They follow the formats of common credential types and of
harmless strings that resemble them.
"""

import string
from random import Random

_ALPHANUMERIC = string.ascii_letters + string.digits
_URL_SAFE = _ALPHANUMERIC + "-_"
_HEX = "0123456789abcdef"

# (prefix, suffix) pairs that surround a credential.
_SECRET_CONTEXTS = (
    ("Authorization: Bearer ", ""),
    ("Authorization: Basic ", ""),
    ("the password is ", ""),
    ("passphrase: ", ""),
    ("pwd=", ";"),
    ("--password ", ""),
    ('"private_key": "', '",'),
    ("export ACCESS_KEY=", ""),
    ("credentials = '", "'"),
    ("client_secret=", ""),
    ('token = "', '"'),
    ("postgres://admin:", "@db.example.com"),
)
_NEUTRAL_CONTEXTS = (
    ("", ""),
    ("", ""),
    ("", "."),
    ("(", ")"),
    ("id=", ""),
    ('"name": "', '",'),
    ("see ", ","),
)
_WORDS = "user file request value index build cache server required wrong reset missing".split()


def generate_synthetic_secret(rng: Random) -> tuple[str, str, str]:
    """Return a random credential and its context as ``(prefix, secret, suffix)``."""

    def rand_str(alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
        )

    structured_secrets = [
        f"ghp_{rand_str(_ALPHANUMERIC, 36)}",
        f"sk_live_{rand_str(_ALPHANUMERIC, 24)}",
        f"sk-{rand_str(_ALPHANUMERIC, 32, 48)}",
        f"AIza{rand_str(_URL_SAFE, 35)}",
        f"AKIA{rand_str(string.ascii_uppercase + string.digits, 16)}",
        f"xoxb-{rand_str(string.digits, 11)}-{rand_str(string.digits, 12)}-{rand_str(_ALPHANUMERIC, 24)}",
        f"eyJ{rand_str(_URL_SAFE, 17, 40)}.eyJ{rand_str(_URL_SAFE, 20, 80)}.{rand_str(_URL_SAFE, 43)}",
        rand_str(_ALPHANUMERIC + "+/", 38, 64) + "=" * rng.randrange(3),
    ]
    generic_secrets = [
        rand_str(_ALPHANUMERIC, 8, 24) + rand_str(string.digits, 1),
        rand_str(_HEX, 12, 40),
    ]
    if rng.random() < 0.5:
        prefix, suffix = rng.choice(_NEUTRAL_CONTEXTS)
        return prefix, rng.choice(structured_secrets), suffix
    prefix, suffix = rng.choice(_SECRET_CONTEXTS)
    return (
        prefix,
        rng.choice(rng.choice([structured_secrets, generic_secrets, generic_secrets])),
        suffix,
    )


def generate_hard_negative(rng: Random) -> str:
    """Return a harmless string that resembles a secret in format or context."""

    def rand_digits(length: int, alphabet: str = string.digits) -> str:
        return "".join(rng.choices(alphabet, k=length))

    words = rng.sample(_WORDS, rng.randint(2, 6))
    if rng.random() < 0.2:
        prefix = rng.choice(
            ["the password is", "a bearer", "the secret", "one token", "password"]
        )
        return f"{prefix} {words[0]}"
    candidates = [
        "-".join(rand_digits(length, _HEX) for length in (8, 4, 4, 4, 12)),
        rand_digits(rng.randint(4, 19)),
        rand_digits(rng.randint(6, 10), _HEX),
        f"v{rand_digits(1)}.{rand_digits(2)}.{rand_digits(1)}-rc{rand_digits(1)}",
        f"20{rand_digits(2)}-{rand_digits(2)}-{rand_digits(2)}T{rand_digits(2)}:{rand_digits(2)}:{rand_digits(2)}Z",
        words[0] + "".join(map(str.title, words[1:])) + rand_digits(rng.randrange(3)),
        "_".join(words).upper(),
        f"https://example.com/{'/'.join(words)}-{rand_digits(3)}",
        f"{words[0]}.{rand_digits(2)}@mail{rand_digits(1)}.example.com",
    ]
    return rng.choice(candidates).join(rng.choice(_NEUTRAL_CONTEXTS))
