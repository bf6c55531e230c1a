"""Analysis of each mall's co-visit network, which links stores that share customers."""
