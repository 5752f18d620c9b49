"""Sources: the landed feed, raw feed files, the tick history, and the decoder."""
