"""Sliding-window computations over consecutive rows."""

import numpy as np

_Moments = tuple[np.ndarray, np.ndarray | float]


def _merge_moments(
    left: _Moments, n_left: int, right: _Moments, n_right: int
) -> _Moments:
    """Merge the means and sums of squared deviations of two windows (Chan, Golub and LeVeque, 1983)."""
    delta = right[0] - left[0]
    right_weight = n_right / (n_left + n_right)
    return left[0] + delta * right_weight, left[1] + right[1] + delta * delta * (
        n_left * right_weight
    )


def _sliding_moments(values: np.ndarray, size: int) -> _Moments:
    if size == 1:
        return values, np.zeros_like(values)
    half = size // 2
    mean, m2 = _sliding_moments(values, half)
    mean, m2 = _merge_moments(
        (mean[:-half], m2[:-half]), half, (mean[half:], m2[half:]), half
    )
    if size % 2:
        return _merge_moments(
            (mean[:-1], m2[:-1]), size - 1, (values[size - 1 :], 0.0), 1
        )
    return mean, m2


def sliding_mean_and_std(
    values: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and sample standard deviation of each of the `len(values) - size + 1` full windows.

    Each window is merged from its halves in log(size) steps. Unlike a running sum, this carries no
    state between windows, so an outlier or NaN affects only the windows that contain it, and constant
    windows have a standard deviation of exactly 0.
    """
    mean, m2 = _sliding_moments(values, size)
    return mean, np.sqrt(m2 / (size - 1))


def before_last_full_window(
    cycle: np.ndarray, is_complete: np.ndarray, is_start: np.ndarray, size: int
) -> np.ndarray:
    """Flag the rows that precede their segment's last window of `size` complete, consecutive cycles.

    `is_start` marks the first row of each segment, a block of adjacent rows from the same machine.
    """
    cycle_diff = np.diff(cycle, prepend=cycle[0])
    continues_run = (
        ~is_start
        & ((cycle_diff == 0) | (cycle_diff == 1))
        & is_complete
        & np.roll(is_complete, 1)
    )
    run_start = np.maximum.accumulate(np.where(continues_run, 0, np.arange(len(cycle))))
    ends_full_window = cycle - cycle[run_start] >= size - 1
    window_start = np.where(
        ends_full_window, cycle - (size - 1), np.iinfo(cycle.dtype).min
    )
    return (
        cycle
        < np.maximum.reduceat(window_start, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
    )
