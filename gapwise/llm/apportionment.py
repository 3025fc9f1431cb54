"""Allocate a total by weight, as capped fractional shares or as integer seats."""

import heapq

import numpy as np


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing the excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - shares[~is_active].sum()
        shares[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return shares


def allocate_sainte_lague(
    seats: int, votes: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate each seat to the party with the highest quotient ``votes / (2 * allocated + 1)``.

    Ties go to the lowest index, and no party exceeds its limit. Increasing ``seats`` never reduces
    a party's allocation. Nearly all seats are allocated in bulk by bisecting for a threshold
    divisor, so the running time does not grow with the number of seats.
    """
    limits = np.where(votes > 0, limits, 0)
    if seats >= limits.sum():
        return limits

    def allocate_by_divisor(divisor: float) -> np.ndarray:
        return np.minimum(np.floor(votes / divisor + 0.5), limits).astype(np.int64)

    low, high = 0.0, 4.0 * votes.max()
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (
            (low, mid) if allocate_by_divisor(mid).sum() <= seats else (mid, high)
        )
    # Reallocate each party's last seat so that rounding errors cannot affect tie-breaking.
    allocated = np.maximum(allocate_by_divisor(high) - 1, 0)
    heap = [
        (-votes[party] / (2 * allocated[party] + 1), party)
        for party in np.flatnonzero(limits)
    ]
    heapq.heapify(heap)
    for _ in range(seats - allocated.sum()):
        party = heapq.heappop(heap)[1]
        allocated[party] += 1
        if allocated[party] < limits[party]:
            heapq.heappush(heap, (-votes[party] / (2 * allocated[party] + 1), party))
    return allocated
