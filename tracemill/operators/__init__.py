"""Generic DataFrame operators for keyed histories, intervals, ranks and graphs, independent of the log schemas."""
