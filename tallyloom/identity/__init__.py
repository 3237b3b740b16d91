"""Identity resolution: link one person's accounts when their natural keys do not match exactly."""
