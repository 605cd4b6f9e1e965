from reelwood.cli import main

main()
