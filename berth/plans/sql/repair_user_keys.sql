-- Current state after writes under a damaged user key went back to the account they were meant for.
STATE_OF_REPAIRED_WRITES
