"""Writers: file tables, labelled fan-out, message topics and relational upserts."""
