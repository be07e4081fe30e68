"""Exact solver for the transportation problem, using successive shortest paths."""

from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np


class Market:
    """Min-cost flow solver in which each sender minimizes transport cost plus receiver price.

    Prices (node potentials) only increase, and only at receivers with no remaining capacity.
    `room` is the remaining capacity per receiver, and `held[receiver][sender]` is the flow.
    """

    def __init__(
        self,
        cost_fn: Callable[[int], np.ndarray],
        price: np.ndarray,
        capacity: np.ndarray,
    ):
        self._costs_from = cost_fn
        self.price = price
        self.room = capacity
        self.held: dict[int, Counter] = defaultdict(Counter)

    def place(self, source: int, supply: int) -> None:
        """Route `supply` more units from `source`, rerouting existing flow where cheapest."""
        while supply:
            senders, receivers = self._cheapest_path(source)
            # Each sender except the source cancels flow to the next receiver on the path.
            reverse_edges = list(zip(senders, receivers[1:]))
            flow = min(
                supply,
                self.room[receivers[0]],
                *(self.held[r][s] for s, r in reverse_edges),
            )
            for sender, receiver in zip(senders, receivers):
                self.held[receiver][sender] += flow
            for sender, receiver in reverse_edges:
                self.held[receiver][sender] -= flow
                if not self.held[receiver][sender]:
                    del self.held[receiver][sender]
            self.room[receivers[0]] -= flow
            supply -= flow

    def _cheapest_path(self, source: int) -> tuple[list[int], list[int]]:
        """Run Dijkstra from `source` to the nearest receiver with spare capacity.

        Update the prices and return the augmenting path's senders and receivers in reverse order.
        """
        distances = self._costs_from(source) + self.price
        prev_sender = np.full(len(distances), source)
        prev_receiver = {source: None}
        visited = np.zeros(len(distances), dtype=bool)
        while not self.room[receiver := np.where(visited, np.inf, distances).argmin()]:
            visited[receiver] = True
            for sender in self.held[receiver]:
                if sender not in prev_receiver:
                    prev_receiver[sender] = receiver
                    total_costs = self._costs_from(sender) + self.price
                    new_distances = (
                        distances[receiver] + total_costs - total_costs[receiver]
                    )
                    is_shorter = (new_distances < distances) & ~visited
                    distances[is_shorter], prev_sender[is_shorter] = (
                        new_distances[is_shorter],
                        sender,
                    )
        self.price[visited] += distances[receiver] - distances[visited]
        senders, receivers = [], []
        while receiver is not None:
            senders.append(prev_sender[receiver])
            receivers.append(receiver)
            receiver = prev_receiver[senders[-1]]
        return senders, receivers
