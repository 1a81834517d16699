"""The state machine that debounces noisy motor states into alerts, shared by batch and streaming jobs."""

from typing import NamedTuple, Self

from rotorwatch.domain import HEALTHY

RAISE, CLEAR = "raise", "clear"


class Latch(NamedTuple):
    """A motor's alert state: whether maintenance is scheduled, the last counted state and its count."""

    scheduled: bool = False
    last_state: int = HEALTHY
    state_count: int = 0

    def after(self, state: int, threshold: int) -> Self:
        """Return the latch after observing ``state``.

        Only states that disagree with the latch are counted, so a healthy state does not reset the fault count,
        nor a fault the recovery count. The latch toggles once the same state is counted ``threshold`` times in a row.
        """
        if (state != HEALTHY) == self.scheduled:
            return self
        count = 1 + self.state_count * (state == self.last_state)
        return type(self)(
            self.scheduled ^ (count >= threshold), state, min(count, threshold - 1)
        )
