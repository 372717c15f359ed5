"""Team and driver graphs, with graph algorithms implemented as DataFrame joins.

Iterative algorithms checkpoint to shared storage, so query plans stay short and losing an executor costs only one step.
"""
