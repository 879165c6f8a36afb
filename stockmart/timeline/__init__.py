"""Stock history reconstructed from the feed, since the fact table overwrites earlier states."""
