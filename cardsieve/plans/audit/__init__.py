"""Jobs that detect and repair inconsistencies between the stores."""
