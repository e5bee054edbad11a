"""Credentials for a broker or a database."""

import os
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Login:
    """A username and password. The password is omitted from ``repr`` to keep it out of logs and tracebacks."""

    username: str
    password: str = field(repr=False)

    @classmethod
    def from_environment(cls, prefix: str) -> "Login":
        """Read ``<prefix>_USERNAME`` and ``<prefix>_PASSWORD``. Unlike CLI args, they stay out of process listings."""
        env_vars = (f"{prefix}_USERNAME", f"{prefix}_PASSWORD")
        if missing := [name for name in env_vars if name not in os.environ]:
            raise ValueError(f"Set {' and '.join(missing)} to log in")
        return cls(*(os.environ[name] for name in env_vars))
