"""The bronze layer: raw market API responses, stored unmodified as JSON documents organised by date."""
