"""Jobs that traverse ``parent_id`` links from child entities to their parent governments."""
