"""Query plan utilities shared by the operators: checkpoints, size checks, salted joins and ranking."""
