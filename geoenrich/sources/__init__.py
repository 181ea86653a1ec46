"""Reading and writing: input tables and streams, CSV round trips, the cell topic, remote fetches, output folders."""
