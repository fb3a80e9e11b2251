"""Writers for lake partitions, incrementally loaded tables, source extracts and the serving database."""
