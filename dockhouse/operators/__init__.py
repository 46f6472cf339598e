"""Generic DataFrame transformations, independent of the bike and weather datasets."""
