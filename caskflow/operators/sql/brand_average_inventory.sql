-- uses: parts
SELECT Brand, BeginValue, EndValue, AvgInventoryValue FROM bai
