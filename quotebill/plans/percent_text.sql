SELECT PK, SK, CAST(BindRatio AS VARCHAR) || '%' AS ratio_text, BindRatio AS ratio_back FROM producer_counters
