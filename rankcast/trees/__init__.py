"""The tree ensemble, and how tasks evaluate it on a batch of rows."""
